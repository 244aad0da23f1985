-- Gold windows over silver: per device, 5-minute windows sliding by 1 minute.
-- Means are exact: values are summed as integers at 10 decimal places and the
-- quotient is rounded half away from zero.
WITH src AS (
    SELECT device_id,
           epoch_ms("timestamp") // 60000 AS minute,
           temperature,
           humidity,
           CASE WHEN NOT isnan(temperature) THEN (temperature::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS t10,
           CASE WHEN NOT isnan(humidity) THEN (humidity::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS h10
    FROM silver_readings
),
expanded AS (
    SELECT device_id, minute - r.i AS start_minute, temperature, t10, h10
    FROM src CROSS JOIN range(5) AS r(i)
),
agg AS (
    SELECT device_id, start_minute,
           sum(t10) AS ts, count(t10) AS tn,
           sum(h10) AS hs, count(h10) AS hn,
           max(temperature) AS max_temperature
    FROM expanded
    GROUP BY device_id, start_minute
)
SELECT device_id,
       to_timestamp(start_minute * 60) AS window_start,
       to_timestamp(start_minute * 60 + 300) AS window_end,
       CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + 1000000000 * tn) // (2000000000 * tn)) / 10.0 END AS avg_temperature,
       CASE WHEN hn > 0 THEN sign(hs) * ((2 * abs(hs) + 1000000000 * hn) // (2000000000 * hn)) / 10.0 END AS avg_humidity,
       max_temperature,
       CASE WHEN max_temperature > 80.0 OR isnan(max_temperature) THEN 'CRITICAL' ELSE 'NORMAL' END AS alert_status
FROM agg
