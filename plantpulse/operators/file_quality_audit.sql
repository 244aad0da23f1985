-- Per source file: records, clean rows and failures counted under the first failed rule.
WITH flagged AS (
    SELECT _input_file_name, _ingested_time,
           CASE WHEN device_id IS NULL THEN 'device'
                WHEN NOT coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
                          AND substr("timestamp", 12, 2) <= '23'
                          AND try_cast(substr("timestamp", 1, 23) AS TIMESTAMP) IS NOT NULL, false) THEN 'timestamp'
                WHEN humidity IS NULL THEN 'humidity' END AS reason
    FROM bronze_readings
)
SELECT _input_file_name,
       count(*) AS record_count,
       count(*) FILTER (WHERE reason IS NULL) AS clean_count,
       count(*) FILTER (WHERE reason = 'device') AS bad_device,
       count(*) FILTER (WHERE reason = 'timestamp') AS bad_timestamp,
       count(*) FILTER (WHERE reason = 'humidity') AS bad_humidity,
       max(_ingested_time) AS ingestion_end
FROM flagged
GROUP BY _input_file_name
