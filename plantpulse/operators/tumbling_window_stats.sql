-- Per device, non-overlapping 5-minute windows over silver, with reading counts.
WITH src AS (
    SELECT device_id,
           epoch_ms("timestamp") // 300000 AS slot,
           temperature,
           CASE WHEN NOT isnan(temperature) THEN (temperature::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS t10,
           CASE WHEN NOT isnan(humidity) THEN (humidity::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS h10
    FROM silver_readings
),
agg AS (
    SELECT device_id, slot, count(*) AS reading_count,
           sum(t10) AS ts, count(t10) AS tn, sum(h10) AS hs, count(h10) AS hn,
           max(temperature) AS max_temperature
    FROM src
    GROUP BY device_id, slot
)
SELECT device_id,
       to_timestamp(slot * 300) AS window_start,
       to_timestamp(slot * 300 + 300) AS window_end,
       reading_count,
       CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + 1000000000 * tn) // (2000000000 * tn)) / 10.0 END AS avg_temperature,
       CASE WHEN hn > 0 THEN sign(hs) * ((2 * abs(hs) + 1000000000 * hn) // (2000000000 * hn)) / 10.0 END AS avg_humidity,
       max_temperature,
       CASE WHEN max_temperature > 80.0 OR isnan(max_temperature) THEN 'CRITICAL' ELSE 'NORMAL' END AS alert_status
FROM agg
