-- Per device (null a group of its own): readings and hot, corrupt and warned counts.
SELECT device_id,
       count(*) AS readings,
       count(*) FILTER (WHERE temperature > 80.0 OR isnan(temperature)) AS hot_readings,
       count(*) FILTER (WHERE humidity IS NULL) AS corrupt_readings,
       count(*) FILTER (WHERE status = 'WARNING') AS warned_readings
FROM bronze_readings
GROUP BY device_id
