WITH loads AS (
    SELECT e.job_id, e.task_index, e.time_us, e.machine_id,
        count(DISTINCT (u.job_id, u.task_index)) FILTER (u.job_id IS NOT NULL) AS running_tasks,
        coalesce(sum(cpu_rate), 0) AS cpu_load, coalesce(sum(canonical_memory_usage), 0) AS memory_load
    FROM (SELECT DISTINCT job_id, task_index, time_us, machine_id FROM task_events WHERE event_type = 2) e
    LEFT JOIN task_usage u ON u.machine_id = e.machine_id AND start_us <= time_us AND end_us > time_us
    WHERE e.machine_id IS NOT NULL GROUP BY ALL
), sized AS (
    SELECT *, (SELECT last(m.cpus ORDER BY m.time_us, m.event_type, m.cpus) FROM machine_events m
        WHERE m.machine_id = l.machine_id AND m.time_us <= l.time_us AND m.cpus IS NOT NULL) AS cpus
    FROM loads l
)
SELECT *, cpu_load / nullif(cpus, 0) AS cpu_utilisation FROM sized
