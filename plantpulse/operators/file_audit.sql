-- Bronze records and first and last ingestion time per source file, newest first.
SELECT _input_file_name, count(*) AS record_count,
       min(_ingested_time) AS ingestion_start, max(_ingested_time) AS ingestion_end
FROM bronze_readings
GROUP BY _input_file_name
ORDER BY ingestion_end DESC
