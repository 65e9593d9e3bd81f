-- The poll that supplies the board of each station visit.
SELECT cycle_id, station_name, api, poll_id
FROM {{departure_lists}}
WHERE api IN ('v6', 'vbb') AND len(entries) > 0
QUALIFY row_number() OVER (PARTITION BY cycle_id, station_name ORDER BY api = 'vbb', fetched_at, poll_id) = 1
