WITH capacities AS (
    SELECT machine_id, unnest(['cpu', 'mem']) AS resource, unnest([avg(cpus), avg(memory)]) AS capacity
    FROM machine_events GROUP BY machine_id
), amounts AS (
    SELECT machine_id, start_us, end_us, unnest(['cpu', 'mem']) AS resource,
        unnest([cpu_rate, canonical_memory_usage]) AS amount
    FROM task_usage WHERE start_us < end_us
), segments AS (
    SELECT *, lead(a) OVER (PARTITION BY machine_id, resource ORDER BY a) AS b
    FROM (SELECT DISTINCT machine_id, resource, unnest([start_us, end_us]) AS a FROM amounts WHERE amount IS NOT NULL)
    QUALIFY b IS NOT NULL
)
SELECT s.resource, s.machine_id, a AS start_us, b AS end_us, count(amount) AS active_rows,
    coalesce(sum(amount), 0) AS total_load, total_load / nullif(max(capacity), 0) AS utilisation
FROM segments s
LEFT JOIN amounts u ON u.machine_id = s.machine_id AND u.resource = s.resource AND u.start_us <= a AND u.end_us > a
LEFT JOIN capacities c ON c.machine_id = s.machine_id AND c.resource = s.resource
GROUP BY s.resource, s.machine_id, a, b
