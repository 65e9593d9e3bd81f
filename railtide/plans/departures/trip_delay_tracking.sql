WITH timed AS (
    SELECT *, coalesce((delay_seconds::HUGEINT - (delay_seconds % 60 + 60) % 60) // 60, delay_in_minutes) AS minutes
    FROM {{decode_departures}}
), sightings AS (
    SELECT *, greatest(minutes, 0)::BIGINT AS delay,
           lag(greatest(minutes, 0)) OVER (
               PARTITION BY station_name, trip_id, api ORDER BY fetched_at, poll_id, position) AS previous
    FROM timed WHERE trip_id IS NOT NULL AND minutes IS NOT NULL
)
SELECT station_name, trip_id,
       last(line_name ORDER BY fetched_at, poll_id, position) FILTER (line_name IS NOT NULL) AS line_name,
       last(direction ORDER BY fetched_at, poll_id, position) FILTER (direction IS NOT NULL) AS direction,
       count(*) AS sightings, count(*) FILTER (delay <> previous) AS revisions,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
       first(delay ORDER BY fetched_at, poll_id, position) AS first_delay,
       last(delay ORDER BY fetched_at, poll_id, position) AS last_delay,
       max(delay) AS max_delay
FROM sightings GROUP BY station_name, trip_id
