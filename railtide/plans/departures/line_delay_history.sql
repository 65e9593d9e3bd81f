WITH occupied AS (
    SELECT line_name, epoch_us(fetched_at) // 900000000 AS slot, count(*) AS entries,
           avg(greatest(0, floor(delay_seconds / 60))) AS mean_delay
    FROM {{decode_departures}}
    WHERE line_name IS NOT NULL AND delay_seconds IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT line_name, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM occupied
    GROUP BY line_name, slot // 96
)
SELECT line_name, to_timestamp(slot * 900) AS slot_start,
       printf('%02d:%02d', slot % 96 // 4, slot % 4 * 15) AS slot_label, coalesce(entries, 0) AS entries, mean_delay
FROM grid LEFT JOIN occupied USING (line_name, slot)
