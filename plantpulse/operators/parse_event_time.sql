-- Bronze with event-time text replaced by its UTC instant. Valid text is exactly
-- YYYY-MM-DDTHH:MM:SS.fff followed by Z or +HH:MM / -HH:MM, naming a real date and
-- time; the offset is subtracted. Anything else becomes null.
SELECT device_id,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
                 AND substr("timestamp", 12, 2) <= '23'
            THEN timezone('UTC', try_cast(substr("timestamp", 1, 23) AS TIMESTAMP)
                 - CASE WHEN substr("timestamp", 24, 1) = 'Z' THEN INTERVAL 0 MINUTE
                        ELSE (CASE WHEN substr("timestamp", 24, 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(substr("timestamp", 25, 2) AS INTEGER) * 60 + CAST(substr("timestamp", 28, 2) AS INTEGER))
                             * INTERVAL 1 MINUTE END)
       END AS "timestamp",
       temperature, humidity, status, _input_file_name, _ingested_time, _position
FROM bronze_readings
