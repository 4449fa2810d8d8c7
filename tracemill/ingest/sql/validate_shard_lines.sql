WITH cells AS (
    SELECT file_path, delivery, line_no, field_number, field_name, string_split(line_text, ',')[field_number] AS text,
        CASE WHEN file_pattern IS NULL THEN 1
            WHEN len(string_split(line_text, ',')) <> count(*) OVER (PARTITION BY file_path, delivery, line_no) THEN 2
            WHEN text = '' THEN if(mandatory, 3, NULL)
            WHEN CASE field_format
                WHEN 'LONG' THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN 'INTEGER' THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS INT) IS NOT NULL
                WHEN 'FLOAT' THEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                    AND isfinite(try_cast(text AS DOUBLE))
                WHEN 'BOOLEAN' THEN text IN ('0', '1')
                ELSE true END IS NOT TRUE THEN 4
        END AS fault
    FROM shard_lines LEFT JOIN (
        SELECT * FROM (SELECT DISTINCT file_path FROM shard_lines)
        JOIN field_catalog ON file_path GLOB replace(file_pattern, '?', '[0-9]')
    ) USING (file_path)
)
SELECT file_path, delivery, line_no,
    ['unknown_file', 'field_count', 'missing_mandatory', 'bad_format'][fault] AS reason,
    if(fault > 2, field_name, NULL) AS field_name
FROM cells WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path, delivery, line_no ORDER BY fault, field_number) = 1
