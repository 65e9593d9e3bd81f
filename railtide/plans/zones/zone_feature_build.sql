WITH placed AS (
    SELECT record_id, name, city, coalesce(r.latitude <> 0 AND r.longitude IS NOT NULL, false) AS has_own,
           CASE WHEN has_own THEN r.latitude ELSE z.latitude END AS lat,
           CASE WHEN has_own THEN r.longitude ELSE z.longitude END AS lon
    FROM station_records r LEFT JOIN zones z ON zone_name = city
)
SELECT record_id, zone_name, name AS station_name, city AS station_city, lat AS latitude, lon AS longitude,
       population / 1e6 * exp(-pow(2 * 6371 * asin(sqrt(
           pow(sin(radians(z.latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(z.latitude)) * pow(sin(radians(z.longitude - lon) / 2), 2)
       )), 2) / (2 * 50 * 50)) AS influence
FROM placed, zones z
WHERE abs(lat) <= 90 AND abs(lon) <= 180
