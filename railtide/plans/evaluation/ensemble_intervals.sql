WITH combined AS (
    SELECT sample_id, run_id, sum(weight * predicted) AS predicted, stddev_pop(predicted) AS spread
    FROM {{member_predictions}}
    GROUP BY sample_id, run_id
)
SELECT *, predicted - 1.96 * spread AS lower_bound, predicted + 1.96 * spread AS upper_bound FROM combined
