-- Stored gold windows flagged CRITICAL, without humidity, newest first.
SELECT device_id, window_start, window_end, avg_temperature, max_temperature, alert_status
FROM gold_windows
WHERE alert_status = 'CRITICAL'
ORDER BY window_start DESC
