WITH typed AS (
    SELECT poll_id, position, station_name, stations.id AS stored_station_id,
           try_cast(distance_km::VARCHAR AS DECIMAL(6, 2)) AS distance_km, time_of_day, day_of_week,
           is_peak_hour = 1 AS is_peak_hour, is_cologne_bottleneck = 1 AS is_cologne_bottleneck,
           try_cast(delay_minutes::VARCHAR AS DECIMAL(6, 2)) AS delay_minutes, source, observed_at AS api_timestamp
    FROM {{parse_departures}} LEFT JOIN stations ON name = station_name
    WHERE poll_id IN (SELECT poll_id FROM {{chosen_boards}})
)
SELECT * FROM typed WHERE distance_km IS NOT NULL AND delay_minutes IS NOT NULL AND length(station_name) <= 100
