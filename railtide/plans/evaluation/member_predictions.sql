-- Each member's prediction for each complete test row, with the member's validation R² and weight.
SELECT sample_id, run_id, actual_minutes, model, predicted, r2, coalesce(weight, 1 / 3) AS weight
FROM (
    FROM (FROM holdout_scores WHERE split_name = 'test' AND actual_minutes + xgb + rf + gaussian IS NOT NULL)
    UNPIVOT (predicted FOR model IN (xgb, rf, gaussian))
)
LEFT JOIN {{ensemble_weights}} USING (run_id, model)
