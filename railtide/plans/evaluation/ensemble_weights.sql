WITH scored AS (
    SELECT run_id, model, count(*) AS samples,
           CASE WHEN min(actual_minutes) = max(actual_minutes) THEN bool_and(predicted = actual_minutes)::DOUBLE
                ELSE 1 - avg(pow(actual_minutes - predicted, 2)) / var_pop(actual_minutes) END AS r2
    FROM (FROM holdout_scores WHERE split_name = 'validation' AND actual_minutes + xgb + rf + gaussian IS NOT NULL)
    UNPIVOT (predicted FOR model IN (xgb, rf, gaussian))
    GROUP BY run_id, model
)
SELECT *, coalesce(greatest(r2, 0) / nullif(sum(greatest(r2, 0)) OVER (PARTITION BY run_id), 0), 1 / 3) AS weight
FROM scored
