SELECT count(*) AS row_count, avg(delay_minutes) AS mean_delay, median(delay_minutes) AS median_delay,
       min(delay_minutes) AS min_delay, max(delay_minutes) AS max_delay,
       avg(delay_minutes) FILTER (is_peak_hour = 1) AS peak_mean,
       avg(delay_minutes) FILTER (is_peak_hour = 0) AS off_peak_mean,
       peak_mean / nullif(off_peak_mean, 0) AS peak_ratio,
       avg(delay_minutes) FILTER (is_cologne_bottleneck = 1) AS hub_mean,
       avg(delay_minutes) FILTER (is_cologne_bottleneck = 0) AS other_mean,
       hub_mean / nullif(other_mean, 0) AS hub_ratio,
       avg(delay_minutes) FILTER (is_peak_hour = 1 AND is_cologne_bottleneck = 1) AS worst_mean,
       avg(delay_minutes) FILTER (is_peak_hour = 0 AND is_cologne_bottleneck = 0) AS best_mean,
       worst_mean / nullif(best_mean, 0) AS worst_ratio
FROM training_rows
