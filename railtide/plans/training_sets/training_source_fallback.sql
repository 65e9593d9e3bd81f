WITH loaded AS (
    SELECT 'store_up' AS scenario, 'store' AS origin, * FROM real_delays
    UNION ALL BY NAME
    SELECT 'store_up' AS scenario, 'file' AS origin, * FROM training_rows WHERE NOT EXISTS (FROM real_delays)
    UNION ALL BY NAME
    SELECT 'store_down' AS scenario, 'file' AS origin, * FROM training_rows
)
SELECT scenario, source, origin, count(*) AS row_count,
       count(distance_km + time_of_day + day_of_week + is_peak_hour + is_cologne_bottleneck + delay_minutes)
           AS complete_rows,
       avg(delay_minutes) AS mean_delay
FROM loaded
GROUP BY ALL
