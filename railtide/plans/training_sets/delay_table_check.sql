WITH judged AS (
    SELECT id, concat_ws(',',
        CASE WHEN station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations) THEN 'station_unknown' END,
        CASE WHEN time_of_day NOT BETWEEN 0 AND 23 THEN 'hour_range' END,
        CASE WHEN day_of_week NOT BETWEEN 0 AND 6 THEN 'weekday_range' END,
        CASE WHEN length(source) > 20 THEN 'source_length' END
    ) AS reasons
    FROM real_delays
)
SELECT id, reasons = '' AS valid, reasons FROM judged
