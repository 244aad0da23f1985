-- Clean readings per device and reported status, with 2-place exact means.
WITH src AS (
    SELECT device_id, status,
           CASE WHEN NOT isnan(temperature) THEN (temperature::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS t10,
           CASE WHEN NOT isnan(humidity) THEN (humidity::DECIMAL(38, 10) * 10000000000)::HUGEINT END AS h10
    FROM silver_readings
),
agg AS (
    SELECT device_id, status, count(*) AS total_readings,
           sum(t10) AS ts, count(t10) AS tn, sum(h10) AS hs, count(h10) AS hn
    FROM src
    GROUP BY device_id, status
)
SELECT device_id, status, total_readings,
       CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + 100000000 * tn) // (200000000 * tn)) / 100.0 END AS avg_temp,
       CASE WHEN hn > 0 THEN sign(hs) * ((2 * abs(hs) + 100000000 * hn) // (200000000 * hn)) / 100.0 END AS avg_humidity
FROM agg
ORDER BY device_id
