-- Fields and JSON types of all objects in landed arrays; reading fields that an object lacks are 'absent'.
WITH elements AS (
    SELECT file_id, landed_at, i, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS i
          FROM (SELECT * FROM landing_files WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END))
),
objects AS (SELECT * FROM elements WHERE json_type(e) = 'OBJECT'),
sent AS (
    SELECT file_id, landed_at, i, j.key AS field,
           CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM objects, json_each(e) AS j
),
lacking AS (
    SELECT file_id, landed_at, i, field, 'absent' AS json_type
    FROM (SELECT *, unnest(['device_id', 'timestamp', 'temperature', 'humidity', 'status']) AS field FROM objects)
    ANTI JOIN sent USING (file_id, i, field)
)
SELECT field, json_type, count(*) AS elements, count(DISTINCT file_id) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       field NOT IN ('device_id', 'timestamp', 'temperature', 'humidity', 'status')
           OR (field IN ('temperature', 'humidity') AND json_type IN ('string', 'boolean', 'object', 'array')) AS lost
FROM (FROM sent UNION ALL FROM lacking) GROUP BY field, json_type
