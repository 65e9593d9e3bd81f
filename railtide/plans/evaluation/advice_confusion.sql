WITH classes(name, above, up_to) AS (
    VALUES ('normal', '-inf'::DOUBLE, 5::DOUBLE), ('monitor', 5, 10), ('hold', 10, 'inf'::DOUBLE)
), outcomes AS (
    SELECT actual_minutes, predicted FROM {{ensemble_intervals}} JOIN holdout_scores USING (sample_id)
), cells AS (
    SELECT n.name AS needed, a.name AS advised,
           (SELECT count(*) FROM outcomes
            WHERE actual_minutes > n.above AND actual_minutes <= n.up_to
              AND predicted > a.above AND predicted <= a.up_to) AS samples
    FROM classes n, classes a
)
SELECT *, samples / nullif(sum(samples) OVER (PARTITION BY needed), 0) AS share_of_needed FROM cells
