WITH ends AS (
    SELECT run_id, interval_kind, actual_minutes,
           coalesce(predicted - z * spread, greatest(predicted - 3.35, 0)) AS low,
           predicted + coalesce(z * spread, 3.35) AS high
    FROM {{ensemble_intervals}} JOIN holdout_scores USING (sample_id, run_id),
         (VALUES ('z68', 1.0), ('z95', 1.96), ('z99', 2.58), ('fixed', NULL)) kinds(interval_kind, z)
)
SELECT run_id, interval_kind, count(*) AS samples, count(*) FILTER (actual_minutes BETWEEN low AND high) AS covered,
       covered / samples AS coverage, avg(high - low) AS mean_width
FROM ends
GROUP BY run_id, interval_kind
