-- Per silver reading: the alert of the maximum over it and up to 14 earlier readings
-- of its device, labelled with the 5 minutes ending at the reading.
WITH src AS (
    SELECT device_id, "timestamp", _input_file_name, _position, temperature,
           CASE WHEN NOT isnan(temperature) THEN (temperature::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS t10
    FROM silver_readings
),
framed AS (
    SELECT device_id, "timestamp", _input_file_name, _position,
           sum(t10) OVER w AS ts, count(t10) OVER w AS tn,
           max(temperature) OVER w AS max_temperature
    FROM src
    WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", _input_file_name, _position
                 ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
)
SELECT device_id, "timestamp", _input_file_name, _position,
       "timestamp" - INTERVAL 5 MINUTE AS window_start,
       "timestamp" AS window_end,
       CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + 1000000000 * tn) // (2000000000 * tn)) / 10.0 END AS avg_temperature,
       max_temperature,
       CASE WHEN max_temperature > 80.0 OR isnan(max_temperature) THEN 'CRITICAL' ELSE 'NORMAL' END AS alert_status
FROM framed
