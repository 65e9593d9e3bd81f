SELECT a.zone_name AS zone1, b.zone_name AS zone2,
       2 * 6371 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       )) AS distance_km,
       CASE WHEN zone1 = zone2 THEN 0 ELSE exp(-pow(distance_km, 2) / (2 * 30 * 30)) END AS strength
FROM zones a, zones b
