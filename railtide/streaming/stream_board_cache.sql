SELECT station_name, api, poll_id, fetched_at AS cached_at,
       epoch_us(read_at) - epoch_us(fetched_at) < 300000000 AS fresh,
       CASE WHEN fresh THEN body END AS body
FROM (SELECT *, max(fetched_at) OVER () AS read_at FROM board_polls)
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY station_name, api ORDER BY fetched_at DESC, poll_id DESC) = 1
