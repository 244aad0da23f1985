-- Per silver reading: statistics over it and up to 14 earlier readings of its
-- device, ordered by event time, file and position.
WITH src AS (
    SELECT device_id, "timestamp", _input_file_name, _position, temperature,
           CASE WHEN NOT isnan(temperature) THEN (temperature::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS t10,
           CASE WHEN NOT isnan(humidity) THEN (humidity::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS h10
    FROM silver_readings
),
framed AS (
    SELECT device_id, "timestamp", _input_file_name, _position, temperature,
           count(*) OVER w AS frame_size,
           sum(t10) OVER w AS ts, count(t10) OVER w AS tn,
           sum(h10) OVER w AS hs, count(h10) OVER w AS hn,
           max(temperature) OVER w AS rolling_max_temperature
    FROM src
    WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", _input_file_name, _position
                 ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
)
SELECT device_id, "timestamp", _input_file_name, _position, temperature,
       frame_size::INTEGER AS frame_size,
       CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + 1000000000 * tn) // (2000000000 * tn)) / 10.0 END AS rolling_avg_temperature,
       rolling_max_temperature,
       CASE WHEN hn > 0 THEN sign(hs) * ((2 * abs(hs) + 1000000000 * hn) // (2000000000 * hn)) / 10.0 END AS rolling_avg_humidity
FROM framed
