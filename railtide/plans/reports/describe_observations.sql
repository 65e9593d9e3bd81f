WITH names(column_name) AS (
    VALUES ('distance_km'), ('time_of_day'), ('day_of_week'), ('is_peak_hour'), ('is_cologne_bottleneck'),
           ('delay_minutes')
), cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (row_id, batch_id, source, observed_at))::DOUBLE FROM training_rows)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS value_count, count(name) - count(value) AS null_count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM names LEFT JOIN cells ON name = column_name
GROUP BY column_name
