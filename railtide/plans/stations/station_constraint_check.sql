WITH judged AS (
    SELECT record_id, concat_ws(',',
        CASE WHEN name IS NULL THEN 'name_null' END,
        CASE WHEN length(name) > 100 THEN 'name_length' END,
        CASE WHEN length(eva) > 10 THEN 'eva_length' END,
        CASE WHEN length(ds100) > 5 THEN 'ds100_length' END,
        CASE WHEN abs(latitude) >= 100 THEN 'latitude_range' END,
        CASE WHEN abs(longitude) >= 1000 THEN 'longitude_range' END,
        CASE WHEN count(name) OVER (PARTITION BY name ORDER BY record_id) > 1 THEN 'name_repeated' END,
        CASE WHEN count(eva) OVER (PARTITION BY eva ORDER BY record_id) > 1 THEN 'eva_repeated' END
    ) AS reasons
    FROM station_records
)
SELECT record_id, reasons = '' AS valid, reasons FROM judged
