WITH capacities AS (
    SELECT machine_id, unnest(['cpu', 'mem']) AS resource, unnest([avg(cpus), avg(memory)]) AS capacity
    FROM machine_events WHERE machine_id IN (SELECT machine_id FROM task_events WHERE event_type = 2)
    GROUP BY machine_id
), amounts AS (
    SELECT machine_id, start_us, end_us, unnest(['cpu', 'mem']) AS resource,
        unnest([cpu_rate, canonical_memory_usage]) AS amount
    FROM task_usage
), edges AS (
    SELECT machine_id, resource, unnest([start_us, end_us]) AS a, unnest([amount, -amount]) AS step
    FROM amounts WHERE amount IS NOT NULL
), segments AS (
    SELECT machine_id, resource, a, lead(a) OVER w AS b, sum(sum(step)) OVER w AS total_load
    FROM edges GROUP BY machine_id, resource, a WINDOW w AS (PARTITION BY machine_id, resource ORDER BY a)
), buckets AS (
    SELECT resource, printf('%.3f', total_load / capacity)::DOUBLE AS utilisation, count(e.time_us) AS evictions
    FROM segments s JOIN capacities USING (machine_id, resource)
    LEFT JOIN task_events e ON e.machine_id = s.machine_id AND e.event_type = 2 AND e.time_us >= a AND e.time_us < b
    WHERE b IS NOT NULL AND capacity > 0 GROUP BY ALL
)
SELECT *, (sum(evictions) OVER (PARTITION BY resource ORDER BY utilisation))::BIGINT AS cumulative_evictions
FROM buckets WHERE utilisation <= 1
