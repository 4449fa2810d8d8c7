WITH cells AS (
    SELECT file_path, delivery, line_no, mandatory, field_format, string_split(line_text, ',') AS f,
        f[field_number] AS text
    FROM (SELECT file_path, min(delivery) AS delivery FROM shard_lines WHERE file_path LIKE 'task_usage/%'
        GROUP BY file_path)
    JOIN field_catalog ON file_path GLOB replace(file_pattern, '?', '[0-9]')
    JOIN shard_lines USING (file_path, delivery)
), good_lines AS (
    SELECT file_path, delivery, any_value(f) AS fields FROM cells GROUP BY file_path, delivery, line_no
    HAVING count(*) = len(fields) AND bool_and(CASE WHEN text = '' THEN NOT mandatory
        WHEN field_format = 'LONG' THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN field_format = 'INTEGER' THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS INT) IS NOT NULL
        WHEN field_format = 'FLOAT' THEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) IS TRUE
        ELSE field_format = 'STRING' OR text IN ('0', '1') END)
)
SELECT file_path, regexp_extract(split_part(file_path, '/', -1), '[0-9]+')::INT AS shard_no, delivery,
    count(*) AS rows_loaded, coalesce(sum(try_cast(fields[6] AS DOUBLE)), 0) AS cpu_rate_sum
FROM good_lines GROUP BY file_path, delivery
