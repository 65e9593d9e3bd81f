SELECT poll_id, position, station_name, api, fetched_at,
       CASE WHEN json_type(entry, '$.tripId') = 'VARCHAR' THEN entry ->> '$.tripId' END AS trip_id,
       CASE WHEN json_type(entry, '$.line.name') = 'VARCHAR' THEN entry ->> '$.line.name' END AS line_name,
       CASE WHEN json_type(entry, '$.direction') = 'VARCHAR' THEN entry ->> '$.direction' END AS direction,
       CASE WHEN json_type(entry, '$.when') = 'VARCHAR' THEN entry ->> '$.when' END AS when_text,
       CASE WHEN json_type(entry, '$.delay') LIKE '%BIGINT' THEN (entry ->> '$.delay')::BIGINT END AS delay_seconds,
       CASE WHEN json_type(entry, '$.delayInMinutes') LIKE '%BIGINT'
            THEN (entry ->> '$.delayInMinutes')::BIGINT END AS delay_in_minutes
FROM {{departure_entries}}
WHERE json_type(entry) = 'OBJECT'
