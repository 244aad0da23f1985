-- Each device's last 15 raw temperatures, numbered from 0 oldest first.
WITH ranked AS (
    SELECT device_id, "timestamp", temperature,
           row_number() OVER (PARTITION BY device_id
                              ORDER BY "timestamp" DESC, _input_file_name DESC, _position DESC) AS from_end
    FROM silver_readings
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY device_id) AS kept_rows
    FROM ranked
    WHERE from_end <= 15
)
SELECT device_id, (kept_rows - from_end)::INTEGER AS position, "timestamp", temperature
FROM kept
