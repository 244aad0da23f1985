-- Each device's newest rolling row: statistics over its last 15 readings.
WITH src AS (
    SELECT device_id, "timestamp", temperature,
           CASE WHEN NOT isnan(temperature) THEN (temperature::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS t10,
           row_number() OVER (PARTITION BY device_id
                              ORDER BY "timestamp" DESC, _input_file_name DESC, _position DESC) AS from_end
    FROM silver_readings
),
agg AS (
    SELECT device_id, max("timestamp") AS last_ts, sum(t10) AS ts, count(t10) AS tn,
           max(temperature) AS max_temperature
    FROM src
    WHERE from_end <= 15
    GROUP BY device_id
)
SELECT device_id,
       last_ts - INTERVAL 5 MINUTE AS window_start,
       last_ts AS window_end,
       CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + 1000000000 * tn) // (2000000000 * tn)) / 10.0 END AS avg_temperature,
       max_temperature,
       CASE WHEN max_temperature > 80.0 OR isnan(max_temperature) THEN 'CRITICAL' ELSE 'NORMAL' END AS alert_status
FROM agg
