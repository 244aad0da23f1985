-- Per ingestion batch of silver: rows, largest event time, watermark before and after,
-- window contributions dropped as late, and (device, window) pairs closed by the batch.
WITH per_batch AS (
    SELECT _ingested_time, count(*) AS batch_rows, max("timestamp") AS max_timestamp
    FROM silver_readings GROUP BY _ingested_time
),
marks AS (
    SELECT _ingested_time, batch_rows, max_timestamp,
           max(max_timestamp) OVER (ORDER BY _ingested_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS watermark_before,
           max(max_timestamp) OVER (ORDER BY _ingested_time ROWS UNBOUNDED PRECEDING)
               - INTERVAL 10 MINUTE AS watermark_after
    FROM per_batch
),
contrib AS (
    SELECT s.device_id, s._ingested_time, m.watermark_before,
           to_timestamp((epoch_ms(s."timestamp") // 60000 - r.i) * 60 + 300) AS window_end
    FROM silver_readings s JOIN marks m USING (_ingested_time) CROSS JOIN range(5) AS r(i)
),
dropped AS (
    SELECT _ingested_time,
           count(*) FILTER (WHERE watermark_before IS NOT NULL AND window_end <= watermark_before) AS contributions_dropped
    FROM contrib GROUP BY _ingested_time
),
kept AS (
    SELECT DISTINCT device_id, window_end FROM contrib
    WHERE watermark_before IS NULL OR window_end > watermark_before
),
closed AS (
    SELECT m._ingested_time, count(k.device_id) AS windows_closed
    FROM marks m LEFT JOIN kept k
      ON k.window_end <= m.watermark_after AND (m.watermark_before IS NULL OR k.window_end > m.watermark_before)
    GROUP BY m._ingested_time
)
SELECT m._ingested_time, m.batch_rows, m.max_timestamp, m.watermark_before, m.watermark_after,
       d.contributions_dropped, c.windows_closed
FROM marks m JOIN dropped d USING (_ingested_time) JOIN closed c USING (_ingested_time)
ORDER BY m._ingested_time
