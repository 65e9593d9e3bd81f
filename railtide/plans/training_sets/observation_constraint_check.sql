WITH judged AS (
    SELECT row_id, concat_ws(',',
        CASE WHEN time_of_day NOT BETWEEN 0 AND 23 THEN 'hour_range' END,
        CASE WHEN day_of_week NOT BETWEEN 0 AND 6 THEN 'weekday_range' END,
        CASE WHEN abs(round(distance_km, 2)) >= 10000 THEN 'distance_overflow' END,
        CASE WHEN abs(round(delay_minutes, 2)) >= 10000 THEN 'delay_overflow' END,
        CASE WHEN length(source) > 20 THEN 'source_length' END
    ) AS reasons
    FROM training_rows
)
SELECT row_id, reasons = '' AS valid, reasons FROM judged
