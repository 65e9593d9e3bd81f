WITH samples AS (
    SELECT run_id, sample_id, actual_minutes, sum(weight * predicted) AS weighted, avg(predicted) AS plain,
           first({'name': model, 'predicted': predicted}
                 ORDER BY r2 DESC, list_position(['xgb', 'rf', 'gaussian'], model)) AS best
    FROM {{member_predictions}}
    WHERE r2 IS NOT NULL
    GROUP BY run_id, sample_id, actual_minutes
)
SELECT run_id, count(*) AS test_samples, any_value(best.name) AS best_member,
       avg(abs(actual_minutes - weighted)) AS weighted_mae, avg(abs(actual_minutes - plain)) AS equal_mae,
       avg(abs(actual_minutes - best.predicted)) AS best_member_mae
FROM samples
GROUP BY run_id
