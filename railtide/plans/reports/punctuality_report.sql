WITH trains AS (
    SELECT *, (api_timestamp AT TIME ZONE 'UTC')::DATE AS report_date,
           sum((delay_minutes * 100)::BIGINT) OVER same_hour / count(*) OVER same_hour AS hour_mean
    FROM real_delays
    WHERE delay_minutes IS NOT NULL
    WINDOW same_hour AS (PARTITION BY (api_timestamp AT TIME ZONE 'UTC')::DATE, time_of_day)
)
SELECT report_date, count(*) AS total_trains, 100 * avg((delay_minutes <= 5)::INT) AS on_time_percent,
       avg(delay_minutes) AS avg_delay_minutes,
       100 * coalesce(sum(delay_minutes) FILTER (delay_minutes > 0 AND is_cologne_bottleneck), 0)::DOUBLE
           / sum(delay_minutes) FILTER (delay_minutes > 0) AS hub_delay_percent,
       first(time_of_day ORDER BY hour_mean DESC, time_of_day) FILTER (time_of_day IS NOT NULL) AS worst_hour
FROM trains
GROUP BY report_date
