WITH attempts AS (
    SELECT job_id, task_index, machine_id, time_us AS a, coalesce(lead(time_us) OVER w, 9223372036854775807) AS b
    FROM (SELECT DISTINCT job_id, task_index, time_us, event_type, machine_id FROM task_events)
    WHERE event_type BETWEEN 1 AND 6 AND time_us < 9223372036854775807
    WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST)
    QUALIFY event_type = 1
)
SELECT job_id, task_index, machine_id, count(*) AS usage_rows, min(start_us) AS first_us, max(end_us) AS last_us
FROM task_usage u
WHERE start_us < end_us AND NOT EXISTS (
    SELECT 1 FROM attempts r WHERE r.job_id = u.job_id AND r.task_index = u.task_index AND r.machine_id = u.machine_id
    AND greatest(a, start_us) < least(b, end_us)
)
GROUP BY ALL
