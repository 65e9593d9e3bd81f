WITH seen AS (
    SELECT station_name, lower(coalesce(direction, '')) AS direction, count(*) AS departures
    FROM {{decode_departures}}
    GROUP BY ALL
)
SELECT seen.*, distance_km IS NOT NULL AS known, coalesce(distance_km, 50) AS distance_km
FROM seen LEFT JOIN route_distances ON from_station = station_name AND to_direction = direction
