SELECT run_id, model, count(*) AS samples, count(*) FILTER (actual_minutes > 5) AS late_samples,
       avg((predicted > 5)::INT) FILTER (actual_minutes > 5) AS late_recall,
       avg((predicted <= 5)::INT) FILTER (actual_minutes <= 5) AS punctual_recall,
       (late_recall + punctual_recall) / 2 AS balanced_accuracy
FROM {{model_predictions}}
GROUP BY run_id, model
