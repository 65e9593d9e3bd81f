SELECT id, row_number() OVER (ORDER BY api_timestamp NULLS LAST, id) AS position, station_id,
       distance_km::DOUBLE AS distance_km, time_of_day, day_of_week, is_peak_hour::INT AS is_peak_hour,
       is_cologne_bottleneck::INT AS is_cologne_bottleneck, delay_minutes::DOUBLE AS delay_minutes,
       source, api_timestamp AS observed_at
FROM real_delays
