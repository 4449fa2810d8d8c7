WITH cells AS (
    SELECT file_path, line_no, mandatory, field_format, string_split(line_text, ',') AS texts,
        texts[field_number] AS text
    FROM (SELECT file_path, min(delivery) AS delivery FROM shard_lines WHERE file_path LIKE 'task_events/%'
        GROUP BY file_path)
    JOIN field_catalog ON file_path GLOB replace(file_pattern, '?', '[0-9]')
    JOIN shard_lines USING (file_path, delivery)
), good_lines AS (
    SELECT any_value(texts) AS f FROM cells GROUP BY file_path, line_no
    HAVING count(*) = len(f) AND bool_and(CASE WHEN text = '' THEN NOT mandatory
        WHEN field_format = 'LONG' THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN field_format = 'INTEGER' THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS INT) IS NOT NULL
        WHEN field_format = 'FLOAT' THEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) IS TRUE
        ELSE field_format = 'STRING' OR text IN ('0', '1') END)
), arrivals AS (
    SELECT f[1]::BIGINT AS time_us, try_cast(f[2] AS INT) AS missing_info, f[3]::BIGINT AS job_id,
        f[4]::INT AS task_index,
        try_cast(f[5] AS BIGINT) AS machine_id, f[6]::INT AS event_type, nullif(f[7], '') AS user_hash,
        try_cast(f[8] AS INT) AS scheduling_class, f[9]::INT AS priority, try_cast(f[10] AS DOUBLE) AS cpu_request,
        try_cast(f[11] AS DOUBLE) AS memory_request, try_cast(f[12] AS DOUBLE) AS disk_space_request,
        nullif(f[13], '') = '1' AS different_machines_restriction
    FROM good_lines
)
SELECT *, true AS delivered FROM arrivals
UNION
SELECT *, false FROM task_events ANTI JOIN arrivals USING (job_id, task_index, time_us, event_type)
