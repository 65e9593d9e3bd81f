WITH requests AS (
    SELECT DISTINCT poll_id, cycle_id, api, fetched_at, http_status = 429 AND api IN ('iris', 'v6') AS is_limited
    FROM board_polls
), paced AS (
    SELECT *, fetched_at - lag(fetched_at) OVER in_order AS gap, lag(is_limited) OVER in_order AS after_limit
    FROM requests
    WINDOW in_order AS (PARTITION BY cycle_id, api ORDER BY fetched_at, poll_id)
)
SELECT api, (fetched_at AT TIME ZONE 'UTC')::DATE AS report_date, count(*) AS requests,
       count(*) FILTER (gap < INTERVAL 10 SECOND) AS too_soon,
       count(*) FILTER (is_limited) AS limited,
       count(*) FILTER (gap < INTERVAL 10 SECOND AND is_limited) AS too_soon_limited,
       count(*) FILTER (gap < INTERVAL 60 SECOND AND after_limit) AS pauses_cut_short
FROM paced
GROUP BY ALL
