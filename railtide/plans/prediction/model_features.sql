SELECT row_id, distance_km, time_of_day, day_of_week, is_peak_hour, is_cologne_bottleneck,
       2 * is_cologne_bottleneck::DOUBLE AS cologne_effect, 1.5 * is_peak_hour::DOUBLE AS peak_effect,
       exp(-pow(distance_km, 2) / (2 * 50 * 50)) AS distance_decay,
       cologne_effect * peak_effect AS cologne_peak_interaction, cologne_effect AS cologne_kernel, delay_minutes
FROM training_rows
