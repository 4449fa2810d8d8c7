WITH cells AS (
    SELECT file_path, line_no, field_number, field_format, string_split(line_text, ',')[field_number] AS text
    FROM (SELECT file_path, min(delivery) AS delivery FROM shard_lines WHERE file_path LIKE 'task_usage/%'
        GROUP BY file_path)
    JOIN field_catalog ON file_path GLOB replace(file_pattern, '?', '[0-9]')
    JOIN shard_lines USING (file_path, delivery)
    WHERE len(string_split(line_text, ',')) = 20
), lines AS (
    SELECT file_path, line_no, list(CASE WHEN CASE field_format
        WHEN 'FLOAT' THEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE))
        ELSE regexp_full_match(text, '[0-9]+') END THEN text END ORDER BY field_number) AS f
    FROM cells GROUP BY ALL
)
SELECT file_path, line_no, try_cast(f[3] AS BIGINT) AS job_id, try_cast(f[4] AS INT) AS task_index,
    f[6]::DOUBLE AS cpu_used, f[7]::DOUBLE AS mem_used, f[13]::DOUBLE AS disk_used
FROM lines
