-- Each answered JSON poll once, with its departure list.
SELECT poll_id, cycle_id, station_name, api, fetched_at,
       CASE WHEN json_valid(body) THEN
           CASE json_type(body)
               WHEN 'ARRAY' THEN json_extract(body, '$[*]')
               ELSE json_extract(body, '$.departures[*]')
           END
       END AS entries
FROM (SELECT DISTINCT * FROM board_polls)
WHERE http_status = 200 AND api <> 'iris'
