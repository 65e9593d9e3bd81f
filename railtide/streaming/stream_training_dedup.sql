SELECT DISTINCT * EXCLUDE (row_id, batch_id) FROM training_rows
