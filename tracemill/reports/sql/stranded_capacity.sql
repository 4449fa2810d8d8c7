WITH pieces AS (
    SELECT *, least(end_us, w + 300000000) - greatest(start_us, w) AS us
    FROM (
        SELECT *, unnest(range(start_us // 300000000 * 300000000, end_us, 300000000)) AS w
        FROM task_usage WHERE start_us < end_us AND end_us < 9223372036854775807
    )
), measured AS (
    SELECT machine_id, w, 300 AS seconds, coalesce(sum(cpu_rate * us), 0) / 300000000 AS cpu_load,
        coalesce(sum(canonical_memory_usage * us), 0) / 300000000 AS memory_load
    FROM pieces GROUP BY machine_id, w
), windows AS (
    SELECT unnest(range(min(w), max(w) + 1, 300000000)) AS w FROM pieces
), spans AS (
    SELECT machine_id, time_us AS start_us, lead(time_us, 1, 9223372036854775807) OVER history AS end_us,
        last_value(if(event_type IN (0, 1), event_type, NULL) IGNORE NULLS) OVER history AS switch
    FROM machine_events
    WINDOW history AS (PARTITION BY machine_id ORDER BY time_us, event_type)
), idle AS (
    SELECT machine_id, w, sum(least(end_us, w + 300000000) - greatest(start_us, w)) / 1000000 AS seconds, 0, 0
    FROM spans JOIN windows ON greatest(start_us, w) < least(end_us, w + 300000000)
    WHERE switch IS DISTINCT FROM 1 GROUP BY machine_id, w
), loads AS (
    SELECT * FROM measured UNION ALL SELECT * FROM idle ANTI JOIN measured USING (machine_id, w)
), capacities AS (
    SELECT machine_id, avg(cpus) AS cpus, avg(memory) AS memory FROM machine_events GROUP BY machine_id
)
SELECT w // 3600000000 AS hour_no,
    sum(seconds * greatest(cpus - cpu_load, 0)) AS free_cpu_seconds,
    sum(if(memory_load >= 0.9 * memory, seconds * greatest(cpus - cpu_load, 0), 0)) AS stranded_cpu_seconds,
    sum(seconds * greatest(memory - memory_load, 0)) AS free_memory_seconds,
    sum(if(cpu_load >= 0.9 * cpus, seconds * greatest(memory - memory_load, 0), 0)) AS stranded_memory_seconds
FROM loads JOIN capacities USING (machine_id) WHERE cpus > 0 AND memory > 0 GROUP BY hour_no
