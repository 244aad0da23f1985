-- The five newest clean readings, newest first.
SELECT * FROM silver_readings
ORDER BY "timestamp" DESC, _ingested_time DESC, _input_file_name DESC, _position DESC
LIMIT 5
