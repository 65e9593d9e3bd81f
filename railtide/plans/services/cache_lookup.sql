WITH entries AS (
    SELECT station_name, fetched_at, max(poll_id) AS poll_id
    FROM board_polls
    WHERE api = 'v6' AND http_status = 200
    GROUP BY ALL
), found AS (
    SELECT request_id, fetched_at, poll_id, epoch_us(requested_at) - epoch_us(fetched_at) < 300000000 AS is_hit
    FROM (SELECT DISTINCT * FROM journey_requests) requests
    ASOF LEFT JOIN entries ON requests.station_name = entries.station_name AND requested_at >= fetched_at
)
SELECT request_id, CASE WHEN is_hit THEN 'hit' WHEN NOT is_hit THEN 'expired' ELSE 'miss' END AS status,
       fetched_at AS cached_at, CASE WHEN is_hit THEN poll_id END AS poll_id
FROM found
