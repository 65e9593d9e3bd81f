WITH network AS {{network_build}}
SELECT station_city AS zone_city, * EXCLUDE (station_city)
FROM (WITH station_records AS (SELECT * REPLACE (zone_city AS city) FROM network) SELECT * FROM {{zone_feature_build}})
