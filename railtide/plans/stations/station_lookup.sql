WITH first_listed AS (
    SELECT * FROM station_records QUALIFY record_id = min(record_id) OVER (PARTITION BY name)
)
SELECT DISTINCT request_id, station_name, record_id IS NOT NULL AS found, record_id, eva, ds100, latitude, longitude
FROM journey_requests LEFT JOIN first_listed ON name = station_name
