WITH attempts AS (
    SELECT DISTINCT poll_id, api, station_name, fetched_at, coalesce(http_status = 200, false) AS ok
    FROM board_polls
    WHERE NOT coalesce(http_status = 429 AND api IN ('iris', 'v6'), false)
), marked AS (
    SELECT *, sum(ok::INT) OVER in_order AS streak, lead(fetched_at) OVER in_order AS next_at
    FROM attempts
    WINDOW in_order AS (PARTITION BY api ORDER BY fetched_at, poll_id)
)
SELECT api, first(poll_id ORDER BY fetched_at, poll_id) AS first_poll_id, min(fetched_at) AS started_at,
       list(fetched_at ORDER BY fetched_at)[3] AS tripped_at, max(fetched_at) AS last_failed_at,
       last(next_at ORDER BY fetched_at, poll_id) AS recovered_at,
       count(*) AS failures, count(DISTINCT station_name) AS stations_hit
FROM marked
WHERE NOT ok
GROUP BY api, streak
HAVING count(*) >= 3
