SELECT s.id AS station_id, name, count(delay_minutes) AS observations, avg(delay_minutes) AS mean_delay,
       median(delay_minutes::DOUBLE) AS median_delay,
       avg(delay_minutes) FILTER (is_peak_hour) / nullif(avg(delay_minutes) FILTER (NOT is_peak_hour), 0) AS peak_ratio,
       avg(delay_minutes) FILTER (is_cologne_bottleneck)
           / nullif(avg(delay_minutes) FILTER (NOT is_cologne_bottleneck), 0) AS hub_ratio
FROM stations s LEFT JOIN real_delays d ON d.station_id = s.id
GROUP BY s.id, name
