WITH errors AS (SELECT model, abs(actual_minutes - predicted) AS error FROM {{model_predictions}})
SELECT model, quantile_cont(error, 0.68) AS margin_68, quantile_cont(error, 0.95) AS margin_95,
       quantile_cont(error, 0.99) AS margin_99
FROM errors
GROUP BY model
