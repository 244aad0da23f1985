-- Per device: readings, first and last reading time, and the longest gap in seconds
-- between consecutive readings ordered by time (null with a single reading).
WITH gaps AS (
    SELECT device_id, "timestamp",
           epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp")) AS gap_us
    FROM silver_readings
)
SELECT device_id, count(*) AS readings, min("timestamp") AS first_reading, max("timestamp") AS last_reading,
       max(gap_us) / 1000000.0 AS longest_gap_seconds
FROM gaps
GROUP BY device_id
