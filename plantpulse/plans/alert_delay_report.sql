-- Each silver reading above 80 (or NaN) with its first window that the gold stream's
-- watermark had not closed, the batch that wrote this window, and the seconds in between.
WITH marks AS (
    SELECT _ingested_time,
           max(max(epoch_us("timestamp"))) OVER (ORDER BY _ingested_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 600000000 AS mark_before,
           max(max(epoch_us("timestamp"))) OVER (ORDER BY _ingested_time ROWS UNBOUNDED PRECEDING) - 600000000 AS mark_after
    FROM silver_readings GROUP BY _ingested_time
),
hot AS (
    SELECT row_number() OVER () AS rid, s.*, m.mark_before
    FROM silver_readings s JOIN marks m USING (_ingested_time)
    WHERE temperature > 80.0 OR isnan(temperature)
),
first_windows AS (
    SELECT rid, min((epoch_us("timestamp") // 60000000 - r.i) * 60000000) AS start_us
    FROM hot CROSS JOIN range(5) AS r(i)
    WHERE mark_before IS NULL OR (epoch_us("timestamp") // 60000000 - r.i + 5) * 60000000 > mark_before
    GROUP BY rid
),
closed AS (
    SELECT f.rid, min(m._ingested_time) AS alert_at
    FROM first_windows f JOIN marks m ON m.mark_after >= f.start_us + 300000000 GROUP BY f.rid
)
SELECT device_id, "timestamp", temperature, _input_file_name, _position, _ingested_time,
       make_timestamptz(start_us) AS window_start, alert_at,
       (epoch_us(alert_at) - epoch_us("timestamp")) / 1000000.0 AS delay_seconds,
       CASE WHEN start_us IS NULL THEN 'MISSED' WHEN alert_at IS NULL THEN 'OPEN' ELSE 'RAISED' END AS outcome
FROM hot LEFT JOIN first_windows USING (rid) LEFT JOIN closed USING (rid)
