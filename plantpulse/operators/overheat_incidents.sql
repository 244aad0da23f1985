-- Distinct CRITICAL windows of a device, merged where they overlap or touch.
WITH windows AS (
    SELECT DISTINCT device_id, window_start, window_end, max_temperature
    FROM gold_windows WHERE alert_status = 'CRITICAL'
),
marked AS (
    SELECT *, coalesce(window_start > max(window_end) OVER (
        PARTITION BY device_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
    FROM windows
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY device_id ORDER BY window_start) AS incident FROM marked
)
SELECT device_id, min(window_start) AS incident_start, max(window_end) AS incident_end,
       count(*) AS critical_windows, max(max_temperature) AS peak_temperature
FROM numbered GROUP BY device_id, incident
