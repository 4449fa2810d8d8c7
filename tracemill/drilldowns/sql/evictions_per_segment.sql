WITH usages AS (
    SELECT * FROM task_usage WHERE cpu_rate IS NOT NULL AND start_us < end_us
), segments AS (
    SELECT *, lead(a) OVER (PARTITION BY machine_id ORDER BY a) AS b
    FROM (SELECT DISTINCT machine_id, unnest([start_us, end_us]) AS a FROM usages) QUALIFY b IS NOT NULL
)
SELECT machine_id, a AS start_us, b AS end_us,
    (SELECT coalesce(sum(cpu_rate), 0) FROM usages u
        WHERE u.machine_id = s.machine_id AND u.start_us <= a AND u.end_us > a) AS cpu_load,
    (SELECT count(*) FROM task_events e
        WHERE e.machine_id = s.machine_id AND event_type = 2 AND time_us >= a AND time_us < b) AS evictions
FROM segments s
