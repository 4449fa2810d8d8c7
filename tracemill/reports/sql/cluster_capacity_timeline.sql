WITH events AS (
    SELECT *, row_number() OVER (
        PARTITION BY machine_id ORDER BY time_us, event_type, cpus NULLS FIRST, memory NULLS FIRST
    ) AS seq
    FROM machine_events WHERE time_us < 9223372036854775807
), states AS (
    SELECT t.time_us, coalesce(arg_max(event_type, seq) FILTER (event_type IN (0, 1)), 0) = 0 AS is_on,
        coalesce(arg_max(cpus, seq), 0) AS cpus, coalesce(arg_max(memory, seq), 0) AS memory
    FROM (SELECT DISTINCT time_us FROM events) t JOIN events e ON e.time_us <= t.time_us
    GROUP BY t.time_us, machine_id
)
SELECT time_us, count(*) FILTER (is_on) AS machines_on, sum(if(is_on, cpus, 0)) AS cpus_on,
    sum(if(is_on, memory, 0)) AS memory_on
FROM states GROUP BY time_us
