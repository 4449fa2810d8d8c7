WITH events AS (
    SELECT job_id, task_index, time_us, event_type, max(machine_id) AS machine_id
    FROM task_events WHERE event_type BETWEEN 1 AND 6 AND time_us < 9223372036854775807 GROUP BY ALL
), runs AS (
    SELECT job_id, task_index, time_us, event_type,
        coalesce(machine_id, lag(if(event_type = 1, machine_id, NULL)) OVER history) AS machine_id,
        lag(time_us, 1, -1) OVER history AS previous_us,
        coalesce(max(time_us) FILTER (event_type > 1) OVER history, 0) AS last_ended_us
    FROM events
    WINDOW history AS (
        PARTITION BY job_id, task_index ORDER BY time_us, event_type ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), judged AS (
    SELECT event_type, (
        SELECT last(
            if(start_us >= last_ended_us AND end_us > previous_us, maximum_memory_usage >= assigned_memory_usage, NULL)
            ORDER BY start_us, maximum_memory_usage >= assigned_memory_usage, end_us)
        FROM task_usage u
        WHERE u.job_id = r.job_id AND u.task_index = r.task_index AND u.machine_id = r.machine_id
            AND start_us < time_us AND maximum_memory_usage IS NOT NULL AND assigned_memory_usage IS NOT NULL
    ) AS reached
    FROM runs r WHERE event_type > 1
)
SELECT event_type AS end_type, count(*) AS endings, count(reached) AS measured, count(*) FILTER (reached) AS at_limit,
    100 * at_limit / nullif(measured, 0) AS at_limit_pct
FROM judged GROUP BY event_type
