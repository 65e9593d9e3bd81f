WITH visits AS (
    SELECT DISTINCT cycle_id, station_name FROM board_polls
), last_served AS (
    SELECT station_name, max(fetched_at) AS last_served_at
    FROM {{departure_lists}}
    WHERE api IN ('v6', 'vbb') AND len(entries) > 0
    GROUP BY ALL
)
SELECT station_name, count(*) AS visits, count(*) FILTER (api = 'v6') AS v6_visits,
       count(*) FILTER (api = 'vbb') AS vbb_visits, count(*) FILTER (api IS NULL) AS unserved_visits, last_served_at
FROM visits
LEFT JOIN {{chosen_boards}} USING (cycle_id, station_name)
LEFT JOIN last_served USING (station_name)
GROUP BY ALL
