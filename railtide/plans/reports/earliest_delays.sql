SELECT id, row_number() OVER (ORDER BY api_timestamp NULLS LAST, id)::INT AS position,
       station_id, delay_minutes, source, api_timestamp
FROM real_delays
QUALIFY position <= 1000
