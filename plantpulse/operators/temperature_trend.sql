-- One point per device and window: the stored mean temperature.
SELECT DISTINCT device_id, window_start, avg_temperature
FROM gold_windows
ORDER BY device_id, window_start
