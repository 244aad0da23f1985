-- Per device with readings later than their ingestion: how many, the largest lead in seconds, and the
-- window contributions, of any device, that the gold stream dropped only because this device's reading
-- had set the watermark.
WITH marks AS (
    SELECT b._ingested_time, max(s."timestamp") AS newest,
           max(s."timestamp") FILTER (WHERE s."timestamp" <= s._ingested_time) AS fair
    FROM (SELECT DISTINCT _ingested_time FROM silver_readings) b
    LEFT JOIN silver_readings s ON s._ingested_time < b._ingested_time
    GROUP BY b._ingested_time
),
lost AS (
    SELECT _ingested_time, newest, count(*) AS contributions
    FROM silver_readings s JOIN marks USING (_ingested_time) CROSS JOIN range(5) AS r(i)
    WHERE to_timestamp((epoch_ms(s."timestamp") // 60000 - r.i) * 60 + 300) <= newest - INTERVAL 10 MINUTE
      AND (fair IS NULL OR to_timestamp((epoch_ms(s."timestamp") // 60000 - r.i) * 60 + 300) > fair - INTERVAL 10 MINUTE)
    GROUP BY _ingested_time, newest
),
charged AS (
    SELECT (SELECT min(s.device_id) FROM silver_readings s
            WHERE s."timestamp" = lost.newest AND s._ingested_time < lost._ingested_time) AS device_id, contributions
    FROM lost
)
SELECT device_id, count(*) AS early_readings,
       max(epoch_us("timestamp") - epoch_us(_ingested_time)) / 1000000.0 AS largest_lead_seconds,
       coalesce((SELECT sum(contributions) FROM charged c WHERE c.device_id = s.device_id), 0)::BIGINT AS contributions_lost
FROM silver_readings s WHERE "timestamp" > _ingested_time GROUP BY device_id
