-- Bronze rows that cleaning removes, with the first rule each fails:
-- device, then event time, then humidity.
WITH flagged AS (
    SELECT *,
           regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
               AND substr("timestamp", 12, 2) <= '23'
               AND try_cast(substr("timestamp", 1, 23) AS TIMESTAMP) IS NOT NULL AS ts_ok
    FROM bronze_readings
)
SELECT device_id, "timestamp", temperature, humidity, status, _input_file_name, _ingested_time, _position,
       CASE WHEN device_id IS NULL THEN 'device'
            WHEN ts_ok IS NOT TRUE THEN 'timestamp'
            WHEN humidity IS NULL THEN 'humidity' END AS reject_reason
FROM flagged
WHERE device_id IS NULL OR ts_ok IS NOT TRUE OR humidity IS NULL
