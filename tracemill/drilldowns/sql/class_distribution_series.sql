WITH bars AS (
    SELECT 'job' AS entity, scheduling_class AS x, count(DISTINCT job_id) AS n FROM job_events GROUP BY x
    UNION ALL
    SELECT 'task', scheduling_class, count(DISTINCT (job_id, task_index)) FROM task_events GROUP BY scheduling_class
)
SELECT entity, '{"classes":[' || string_agg(coalesce(x::VARCHAR, 'null'), ',' ORDER BY x NULLS FIRST)
    || '],"counts":[' || string_agg(n, ',' ORDER BY x NULLS FIRST) || ']}' AS series
FROM bars GROUP BY entity
