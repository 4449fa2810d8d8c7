WITH capacities AS (
    SELECT machine_id, unnest(['cpu', 'mem']) AS resource, unnest([avg(cpus), avg(memory)]) AS capacity
    FROM machine_events GROUP BY machine_id
), amounts AS (
    SELECT machine_id, start_us, end_us, unnest(['cpu', 'mem']) AS resource,
        unnest([cpu_rate, canonical_memory_usage]) AS amount
    FROM task_usage
), instants AS (
    SELECT i.machine_id, i.resource, t, capacity, coalesce(sum(amount), 0) AS total_load
    FROM (SELECT DISTINCT machine_id, resource, unnest([start_us, end_us]) AS t FROM amounts) i
    JOIN capacities USING (machine_id, resource)
    LEFT JOIN amounts u ON u.machine_id = i.machine_id AND u.resource = i.resource AND start_us <= t AND end_us > t
    WHERE capacity > 0 GROUP BY ALL
), relieved AS (
    SELECT *, min(t) FILTER (total_load <= capacity) OVER (PARTITION BY machine_id, resource ORDER BY t DESC) AS end_us
    FROM instants
), episodes AS (
    SELECT resource, machine_id, min(t) AS start_us, end_us, max(total_load / capacity) AS peak_utilisation
    FROM relieved WHERE total_load > capacity GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM task_events e
    WHERE e.machine_id = p.machine_id AND event_type = 2 AND time_us >= start_us AND time_us < end_us) AS evictions
FROM episodes p
