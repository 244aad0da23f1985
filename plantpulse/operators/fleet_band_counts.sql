-- Devices per health band of their latest reading; every band present.
WITH ranked AS (
    SELECT device_id, temperature,
           row_number() OVER (PARTITION BY device_id
                              ORDER BY "timestamp" DESC, _input_file_name DESC, _position DESC) AS from_end
    FROM silver_readings
),
banded AS (
    SELECT CASE WHEN temperature > 80.0 OR isnan(temperature) THEN 'OVERHEAT ALERT'
                WHEN temperature > 30.0 THEN 'WARM'
                ELSE 'OK' END AS health_band
    FROM ranked
    WHERE from_end = 1
),
bands AS (SELECT * FROM (VALUES ('OK'), ('WARM'), ('OVERHEAT ALERT')) AS b(health_band))
SELECT bands.health_band, count(banded.health_band) AS devices
FROM bands LEFT JOIN banded ON bands.health_band = banded.health_band
GROUP BY bands.health_band
