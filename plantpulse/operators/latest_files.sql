-- The five most recently ingested source files with their record counts.
WITH per_file AS (
    SELECT _input_file_name, count(*) AS record_count, max(_ingested_time) AS ingestion_end
    FROM bronze_readings
    GROUP BY _input_file_name
)
SELECT regexp_extract(_input_file_name, '[^/]*$') AS file_name, _input_file_name, record_count, ingestion_end
FROM per_file
ORDER BY ingestion_end DESC, _input_file_name DESC
LIMIT 5
