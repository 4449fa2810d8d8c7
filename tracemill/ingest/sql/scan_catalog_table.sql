WITH cells AS (
    SELECT file_path, line_no, field_number, field_format, string_split(line_text, ',')[field_number] AS text
    FROM (SELECT * FROM shard_lines QUALIFY delivery = min(delivery) OVER (PARTITION BY file_path))
    JOIN field_catalog ON file_path GLOB replace(file_pattern, '?', '[0-9]')
    WHERE file_pattern LIKE 'task_events/%' AND len(string_split(line_text, ',')) = 13
), lines AS (
    SELECT file_path, line_no, list(CASE WHEN CASE field_format
        WHEN 'FLOAT' THEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE))
        WHEN 'BOOLEAN' THEN text IN ('0', '1')
        WHEN 'STRING' THEN text <> ''
        ELSE regexp_full_match(text, '[0-9]+') END THEN text END ORDER BY field_number) AS f
    FROM cells GROUP BY ALL
)
SELECT file_path, line_no, try_cast(f[1] AS BIGINT) AS time_us, try_cast(f[2] AS INT) AS missing_info,
    try_cast(f[3] AS BIGINT) AS job_id, try_cast(f[4] AS INT) AS task_index, try_cast(f[5] AS BIGINT) AS machine_id,
    try_cast(f[6] AS INT) AS event_type, f[7] AS user_hash, try_cast(f[8] AS INT) AS scheduling_class,
    try_cast(f[9] AS INT) AS priority, f[10]::DOUBLE AS cpu_request, f[11]::DOUBLE AS memory_request,
    f[12]::DOUBLE AS disk_space_request, f[13] = '1' AS different_machines_restriction
FROM lines
