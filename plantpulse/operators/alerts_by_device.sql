-- CRITICAL gold windows per device, as stored.
SELECT device_id, count(*) AS critical_windows
FROM gold_windows
WHERE alert_status = 'CRITICAL'
GROUP BY device_id
