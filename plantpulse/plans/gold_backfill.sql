-- Gold rebuilt from bronze: clean (as clean_readings), then 5-minute windows sliding by
-- 1 minute per device over every clean reading, with exact 1-place means.
WITH silver_readings AS (
    WITH parsed AS (
    SELECT device_id,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
                     AND substr("timestamp", 12, 2) <= '23'
                THEN timezone('UTC', try_cast(substr("timestamp", 1, 23) AS TIMESTAMP)
                     - CASE WHEN substr("timestamp", 24, 1) = 'Z' THEN INTERVAL 0 MINUTE
                            ELSE (CASE WHEN substr("timestamp", 24, 1) = '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr("timestamp", 25, 2) AS INTEGER) * 60 + CAST(substr("timestamp", 28, 2) AS INTEGER))
                                 * INTERVAL 1 MINUTE END)
           END AS ts,
           temperature, humidity, status, _input_file_name, _ingested_time, _position
    FROM bronze_readings
)
SELECT device_id,
       ts AS "timestamp",
       CASE WHEN isnan(temperature) THEN temperature
            ELSE round(temperature::DECIMAL(38, 10), 1)::DOUBLE END AS temperature,
       humidity, status, _input_file_name, _ingested_time, _position
FROM parsed
WHERE device_id IS NOT NULL AND ts IS NOT NULL AND humidity IS NOT NULL
),
src AS (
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
