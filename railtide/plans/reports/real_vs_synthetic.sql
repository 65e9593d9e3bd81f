WITH sided AS (
    SELECT is_peak_hour, is_cologne_bottleneck, delay_minutes, source = 'synthetic' AS drawn
    FROM training_rows
    WHERE delay_minutes IS NOT NULL AND is_peak_hour IN (0, 1) AND is_cologne_bottleneck IN (0, 1)
      AND source IN ('real', 'real_fused', 'synthetic')
), gaps AS (
    SELECT *, count(*) FILTER (drawn) OVER up_to / nullif(count(*) FILTER (drawn) OVER flags, 0)
              - count(*) FILTER (NOT drawn) OVER up_to / nullif(count(*) FILTER (NOT drawn) OVER flags, 0) AS gap
    FROM sided
    WINDOW flags AS (PARTITION BY is_peak_hour, is_cologne_bottleneck), up_to AS (flags ORDER BY delay_minutes)
)
SELECT is_peak_hour, is_cologne_bottleneck,
       count(*) FILTER (NOT drawn) AS measured_rows, count(*) FILTER (drawn) AS synthetic_rows,
       avg(delay_minutes) FILTER (NOT drawn) AS measured_mean, avg(delay_minutes) FILTER (drawn) AS synthetic_mean,
       max(abs(gap)) AS max_share_gap
FROM gaps
GROUP BY ALL
