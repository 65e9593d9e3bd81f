WITH fields AS (
    SELECT *,
           CASE WHEN (entry ->> '$.delay') IS NOT NULL THEN '$.delay'
                WHEN (entry ->> '$.delayInMinutes') IS NOT NULL THEN '$.delayInMinutes' END AS chosen,
           coalesce(entry ->> '$.when', '') AS written,
           CASE WHEN json_type(entry, '$.direction') = 'VARCHAR'
                THEN lower(entry ->> '$.direction') ELSE '' END AS direction
    FROM {{departure_entries}}
    WHERE json_type(entry) = 'OBJECT'
), timed AS (
    SELECT *, try_cast(entry ->> chosen AS DOUBLE) AS amount,
           CASE WHEN written = '' THEN 0
                WHEN regexp_matches(written, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])')
                     AND try_cast(written AS TIMESTAMP) IS NOT NULL THEN written[12:13]::INT
                ELSE 12 END AS time_of_day
    FROM fields
    WHERE chosen IS NULL OR json_type(entry, chosen) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT poll_id, position, station_name, coalesce(distance_km, 50) AS distance_km, time_of_day,
       (isodow(fetched_at AT TIME ZONE 'UTC') - 1)::INT AS day_of_week,
       (time_of_day IN (7, 8, 9, 16, 17, 18))::INT AS is_peak_hour,
       (contains(direction, 'köln') OR contains(direction, 'cologne'))::INT AS is_cologne_bottleneck,
       greatest(0, CASE chosen WHEN '$.delay' THEN floor(amount / 60) ELSE amount END) AS delay_minutes,
       'real' AS source, fetched_at AS observed_at
FROM timed LEFT JOIN route_distances ON from_station = station_name AND to_direction = direction
