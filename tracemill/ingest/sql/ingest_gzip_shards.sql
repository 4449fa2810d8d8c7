WITH cells AS (
    SELECT file_path, line_no, mandatory, field_format, string_split(line_text, ',') AS f, f[field_number] AS text
    FROM (SELECT file_path, min(delivery) AS delivery FROM shard_lines GROUP BY file_path)
    JOIN field_catalog ON file_path GLOB replace(file_pattern, '?', '[0-9]')
    JOIN shard_lines USING (file_path, delivery)
), lines AS (
    SELECT file_path, line_no, try_cast(any_value(f)[1] AS BIGINT) AS time_us, count(*) FILTER (text = '') AS nulls,
        count(*) = len(any_value(f)) AND bool_and(CASE WHEN text = '' THEN NOT mandatory
            WHEN field_format = 'LONG' THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN field_format = 'INTEGER' THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS INT) IS NOT NULL
            WHEN field_format = 'FLOAT' THEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                AND isfinite(try_cast(text AS DOUBLE)) IS TRUE
            ELSE field_format = 'STRING' OR text IN ('0', '1') END) AS good
    FROM cells GROUP BY file_path, line_no
)
SELECT file_path, split_part(file_path, '/', 1) AS table_name,
    regexp_extract(split_part(file_path, '/', -1), '[0-9]+')::INT AS shard_no,
    count(*) FILTER (good) AS rows_loaded, count(*) FILTER (NOT good) AS rows_rejected,
    sum(if(good, nulls, 0))::BIGINT AS null_values, min(time_us) FILTER (good) AS min_time_us,
    max(time_us) FILTER (good) AS max_time_us
FROM lines GROUP BY file_path
