WITH targeted AS (
    SELECT r.*, row_number() OVER (ORDER BY listed_at NULLS FIRST, record_id) AS step,
           coalesce((SELECT arg_min(s.name, s.id) FROM stations s WHERE s.name = r.name OR s.eva = r.eva), r.name)
               AS target
    FROM station_records r
    WHERE length(name) <= 100 AND coalesce(length(eva), 0) <= 10 AND coalesce(length(ds100), 0) <= 5
      AND coalesce(abs(latitude), 0) < 100 AND coalesce(abs(longitude), 0) < 1000
), granted AS (
    SELECT t.*
    FROM targeted t LEFT JOIN stations holder ON holder.eva = t.eva
    QUALIFY t.eva IS NULL OR target = coalesce(holder.name, first(target) OVER (PARTITION BY t.eva ORDER BY step))
), changes AS (
    SELECT target, arg_max(eva, step) AS eva, arg_max(ds100, step) AS ds100,
           arg_max(latitude, step)::VARCHAR AS latitude, arg_max(longitude, step)::VARCHAR AS longitude
    FROM granted
    GROUP BY target
)
SELECT coalesce(s.name, target) AS name, s.id AS stored_id,
       coalesce(c.eva, s.eva) AS eva, coalesce(c.ds100, s.ds100) AS ds100,
       coalesce(c.latitude::DECIMAL(10, 8), s.latitude) AS latitude,
       coalesce(c.longitude::DECIMAL(11, 8), s.longitude) AS longitude,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN target IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM stations s FULL JOIN changes c ON s.name = target
