-- Expected positions of every landed file against the stored ones.
WITH bodies AS (
    SELECT file_path, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS is_array
    FROM audit_files
),
expected AS (
    SELECT file_path, unnest(range(json_array_length(body)::BIGINT)) AS position FROM bodies WHERE is_array
    UNION ALL
    SELECT file_path, -1 FROM bodies WHERE NOT is_array
),
stored AS (
    SELECT _input_file_name AS file_path, coalesce(_position, -1) AS position, count(*) AS n FROM audit_bronze GROUP BY ALL
),
places AS (
    SELECT file_path, e.position IS NOT NULL AS wanted, coalesce(n, 0) AS n
    FROM (SELECT file_path, position, position AS p FROM expected) e
    FULL JOIN (SELECT file_path, position AS p, n FROM stored) s USING (file_path, p)
),
counted AS (
    SELECT file_path, count(*) FILTER (WHERE wanted) AS expected_rows, coalesce(sum(n), 0)::BIGINT AS stored_rows,
           count(*) FILTER (WHERE wanted AND n = 0) AS missing_rows,
           coalesce(sum(CASE WHEN wanted THEN greatest(n - 1, 0) ELSE n END), 0)::BIGINT AS surplus_rows
    FROM places GROUP BY file_path
    UNION ALL
    SELECT file_path, 0, 0, 0, 0 FROM bodies WHERE file_path NOT IN (SELECT file_path FROM places)
)
SELECT *, CASE WHEN file_path NOT IN (SELECT file_path FROM audit_files) THEN 'UNKNOWN'
               WHEN expected_rows > 0 AND missing_rows = expected_rows THEN 'MISSING'
               WHEN missing_rows > 0 THEN 'PARTIAL'
               WHEN surplus_rows > 0 THEN 'REPEATED' ELSE 'COMPLETE' END AS status
FROM counted
