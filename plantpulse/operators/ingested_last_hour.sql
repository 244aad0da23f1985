-- Bronze records ingested in the hour up to 2025-03-03 03:00 UTC.
SELECT TIMESTAMPTZ '2025-03-03 03:00:00+00' AS as_of, count(*) AS records_ingested
FROM bronze_readings
WHERE _ingested_time > TIMESTAMPTZ '2025-03-03 02:00:00+00'
  AND _ingested_time <= TIMESTAMPTZ '2025-03-03 03:00:00+00'
