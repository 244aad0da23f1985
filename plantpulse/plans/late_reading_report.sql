-- Each silver reading with the watermark its ingestion batch met (largest event time
-- of earlier batches minus 10 minutes) and how many of its 5 windows end at or before it.
WITH per_batch AS (
    SELECT _ingested_time, max("timestamp") AS max_ts FROM silver_readings GROUP BY _ingested_time
),
marks AS (
    SELECT _ingested_time,
           max(max_ts) OVER (ORDER BY _ingested_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS watermark
    FROM per_batch
),
rows_ AS (
    SELECT row_number() OVER () AS rid, s.*, m.watermark
    FROM silver_readings s JOIN marks m USING (_ingested_time)
)
SELECT any_value(device_id) AS device_id, any_value("timestamp") AS "timestamp",
       any_value(_input_file_name) AS _input_file_name, any_value(_position) AS _position,
       any_value(_ingested_time) AS _ingested_time, any_value(watermark) AS watermark,
       (count(*) FILTER (WHERE watermark IS NOT NULL
                          AND to_timestamp((epoch_ms("timestamp") // 60000 - r.i) * 60 + 300) <= watermark))::INTEGER
           AS dropped_windows
FROM rows_ CROSS JOIN range(5) AS r(i)
GROUP BY rid
