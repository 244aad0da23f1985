-- Each device's latest reading and its health band.
WITH ranked AS (
    SELECT device_id, "timestamp", temperature, humidity,
           row_number() OVER (PARTITION BY device_id
                              ORDER BY "timestamp" DESC, _input_file_name DESC, _position DESC) AS from_end
    FROM silver_readings
)
SELECT device_id, "timestamp", temperature, humidity,
       CASE WHEN temperature > 80.0 OR isnan(temperature) THEN 'OVERHEAT ALERT'
            WHEN temperature > 30.0 THEN 'WARM'
            ELSE 'OK' END AS health_band
FROM ranked
WHERE from_end = 1
