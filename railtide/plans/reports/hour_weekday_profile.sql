SELECT day_of_week, time_of_day, count(*) AS observations, avg(delay_minutes) AS mean_delay,
       count(*) FILTER (delay_minutes <= 5) AS normal_count,
       count(*) FILTER (delay_minutes > 5 AND delay_minutes <= 10) AS monitor_count,
       count(*) FILTER (delay_minutes > 10) AS hold_count
FROM (SELECT DISTINCT * EXCLUDE (id, created_at) FROM real_delays)
WHERE day_of_week IS NOT NULL AND time_of_day IS NOT NULL AND delay_minutes IS NOT NULL
GROUP BY ALL
