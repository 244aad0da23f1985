-- One verdict per source file: ANOMALY when a clean reading of it raised a rolling
-- alert, else CORRUPT when any of its rows was filtered, else NORMAL.
WITH parsed AS (
    SELECT device_id, humidity, _input_file_name, _position,
           CASE WHEN isnan(temperature) THEN temperature
                ELSE round(temperature::DECIMAL(38, 10), 1)::DOUBLE END AS temperature,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
                     AND substr("timestamp", 12, 2) <= '23'
                THEN timezone('UTC', try_cast(substr("timestamp", 1, 23) AS TIMESTAMP)
                     - CASE WHEN substr("timestamp", 24, 1) = 'Z' THEN INTERVAL 0 MINUTE
                            ELSE (CASE WHEN substr("timestamp", 24, 1) = '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr("timestamp", 25, 2) AS INTEGER) * 60 + CAST(substr("timestamp", 28, 2) AS INTEGER))
                                 * INTERVAL 1 MINUTE END)
           END AS ts
    FROM bronze_readings
),
flagged AS (
    SELECT *, device_id IS NOT NULL AND ts IS NOT NULL AND humidity IS NOT NULL AS is_clean
    FROM parsed
),
alerted AS (
    SELECT _input_file_name, true AS is_clean,
           coalesce(max(temperature) OVER (PARTITION BY device_id ORDER BY ts, _input_file_name, _position
                                           ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) > 80.0
                    OR isnan(max(temperature) OVER (PARTITION BY device_id ORDER BY ts, _input_file_name, _position
                                                    ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)), false) AS is_alert
    FROM flagged
    WHERE is_clean
    UNION ALL
    SELECT _input_file_name, false, false FROM flagged WHERE NOT is_clean
)
SELECT _input_file_name,
       CASE WHEN bool_or(is_alert) THEN 'ANOMALY'
            WHEN bool_or(NOT is_clean) THEN 'CORRUPT'
            ELSE 'NORMAL' END AS outcome
FROM alerted
GROUP BY _input_file_name
