-- The members' and the ensemble's prediction for each complete test row.
SELECT run_id, model, actual_minutes, predicted FROM {{member_predictions}}
UNION ALL
SELECT run_id, 'ensemble', actual_minutes, predicted
FROM {{ensemble_intervals}} JOIN holdout_scores USING (sample_id, run_id)
