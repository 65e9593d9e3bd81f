SELECT zone_name AS zone_city, record_id, name, city, eva, r.latitude, r.longitude
FROM station_records r JOIN zones ON contains(lower(name), lower(zone_name))
