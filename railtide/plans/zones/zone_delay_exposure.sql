WITH felt AS (
    SELECT zone_name, (api_timestamp AT TIME ZONE 'UTC')::DATE AS report_date, delay_minutes::DOUBLE AS minutes,
           population / 1e6 * exp(-pow(2 * 6371 * asin(sqrt(
               pow(sin(radians(z.latitude - s.latitude) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(z.latitude))
                 * pow(sin(radians(z.longitude - s.longitude) / 2), 2)
           )), 2) / (2 * 50 * 50)) AS influence
    FROM real_delays JOIN stations s ON s.id = station_id, zones z
    WHERE delay_minutes IS NOT NULL AND api_timestamp IS NOT NULL AND s.latitude <> 0 AND s.longitude IS NOT NULL
)
SELECT zone_name, report_date, sum(influence) AS exposure, sum(influence * minutes) AS delay_load,
       delay_load / nullif(exposure, 0) AS weighted_delay
FROM felt
GROUP BY zone_name, report_date
