WITH capacities AS (
    SELECT machine_id, unnest(['cpu', 'mem']) AS resource, unnest([avg(cpus), avg(memory)]) AS capacity
    FROM machine_events GROUP BY machine_id
), amounts AS (
    SELECT machine_id, start_us, end_us, unnest(['cpu', 'mem']) AS resource,
        unnest([cpu_rate, canonical_memory_usage]) AS amount
    FROM task_usage WHERE start_us < end_us AND end_us < 9223372036854775807
), segments AS (
    SELECT *, lead(a) OVER (PARTITION BY machine_id, resource ORDER BY a) AS b
    FROM (SELECT DISTINCT machine_id, resource, unnest([start_us, end_us]) AS a FROM amounts WHERE amount IS NOT NULL)
    QUALIFY b IS NOT NULL
), measured AS (
    SELECT resource, capacity, b - a AS us,
        (SELECT coalesce(sum(amount), 0) FROM amounts u
            WHERE u.machine_id = s.machine_id AND u.resource = s.resource AND start_us <= a
                AND end_us > a) AS total_load,
        (SELECT count(*) FROM task_events e
            WHERE e.machine_id = s.machine_id AND event_type = 2 AND time_us >= a AND time_us < b) AS hits
    FROM segments s JOIN capacities USING (machine_id, resource) WHERE capacity > 0
)
SELECT resource, least(floor(10 * total_load / capacity), 10)::INT AS band, sum(us) / 3600000000 AS machine_hours,
    sum(hits)::BIGINT AS evictions, evictions / machine_hours AS evictions_per_hour
FROM measured GROUP BY resource, band
