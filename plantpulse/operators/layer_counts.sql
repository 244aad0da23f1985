-- Files landed and rows held per layer.
SELECT 'files' AS layer, count(DISTINCT _input_file_name) AS row_count FROM bronze_readings
UNION ALL SELECT 'bronze', count(*) FROM bronze_readings
UNION ALL SELECT 'silver', count(*) FROM silver_readings
UNION ALL SELECT 'gold', count(*) FROM gold_windows
