-- Each entry of each departure list, as JSON.
SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS position, unnest(entries) AS entry
FROM {{departure_lists}}
