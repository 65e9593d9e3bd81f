SELECT batch_id, count(*) AS total_rows, count(*) FILTER (source = 'real') AS real_rows,
       count(*) FILTER (source = 'real_fused') AS fused_rows, count(*) FILTER (source = 'synthetic') AS synthetic_rows,
       count(*) FILTER (source IS NULL OR source NOT IN ('real', 'real_fused', 'synthetic')) AS other_rows,
       (real_rows + fused_rows) / total_rows AS measured_share
FROM training_rows
GROUP BY batch_id
