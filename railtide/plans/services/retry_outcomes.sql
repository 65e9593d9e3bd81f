WITH requests AS (
    SELECT DISTINCT poll_id, cycle_id, station_name, api, fetched_at, coalesce(http_status = 200, false) AS ok
    FROM board_polls
), numbered AS (
    SELECT api, ok, least(row_number() OVER in_order, 4)::INT AS attempt,
           bool_or(ok) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NOT TRUE AS is_needed
    FROM requests
    WINDOW in_order AS (PARTITION BY cycle_id, station_name, api ORDER BY fetched_at, poll_id)
)
SELECT api, attempt, count(*) AS requests, count(*) FILTER (is_needed) AS needed,
       count(*) FILTER (is_needed AND ok) AS first_answers, first_answers / nullif(needed, 0) AS success_rate
FROM numbered
GROUP BY api, attempt
