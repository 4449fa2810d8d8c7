WITH capacities AS (
    SELECT machine_id, unnest(['cpu', 'mem']) AS resource, unnest([avg(cpus), avg(memory)]) AS capacity
    FROM machine_events GROUP BY machine_id
), amounts AS (
    SELECT machine_id, start_us, end_us, unnest(['cpu', 'mem']) AS resource,
        unnest([cpu_rate, canonical_memory_usage]) AS amount
    FROM task_usage
), loads AS (
    SELECT machine_id, resource, t, sum(amount) AS total_load
    FROM (SELECT DISTINCT machine_id, start_us AS t FROM task_usage) JOIN amounts USING (machine_id)
    WHERE amount IS NOT NULL AND start_us <= t AND end_us > t GROUP BY ALL
)
SELECT machine_id, resource, max(total_load) AS peak_load, capacity, peak_load / nullif(capacity, 0) AS utilisation
FROM loads LEFT JOIN capacities USING (machine_id, resource) GROUP BY machine_id, resource, capacity
