WITH copies AS (
    SELECT split_part(file_path, '/', 1) AS table_name,
        regexp_extract(split_part(file_path, '/', -1), '[0-9]+')::INT AS shard_no,
        delivery, count(*) AS lines, list_sort(list(DISTINCT line_no || ':' || line_text)) AS content
    FROM shard_lines SEMI JOIN field_catalog ON file_path GLOB replace(file_pattern, '?', '[0-9]') GROUP BY ALL
), shards AS (
    SELECT table_name, shard_no, count(*) AS deliveries, min(delivery) AS first_delivery,
        arg_min(lines, delivery) AS line_count, count(DISTINCT content) > 1 AS changed
    FROM copies GROUP BY ALL
), numbers AS (
    SELECT table_name, unnest(generate_series(0, max(shard_no)))::INT AS shard_no FROM shards GROUP BY table_name
)
SELECT table_name, shard_no, coalesce(deliveries, 0) AS deliveries, first_delivery, line_count,
    EXISTS (SELECT 1 FROM shards h
        WHERE h.table_name = s.table_name AND h.shard_no > s.shard_no AND h.first_delivery < s.first_delivery) AS late,
    coalesce(changed, false) AS changed
FROM numbers LEFT JOIN shards s USING (table_name, shard_no)
