-- The stream ends with the table that one merge of all records gives.
SELECT * FROM {{station_upsert}}
