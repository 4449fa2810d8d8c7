WITH events AS (
    SELECT job_id, task_index, time_us, event_type, machine_id, max(priority) AS priority
    FROM task_events WHERE machine_id IS NOT NULL AND time_us < 9223372036854775807 GROUP BY ALL
)
SELECT e.job_id, e.task_index, e.time_us, e.machine_id, e.priority, s.job_id AS by_job_id,
    s.task_index AS by_task_index,
    s.priority AS by_priority, s.time_us - e.time_us AS lag_us
FROM events e JOIN events s ON s.machine_id = e.machine_id
WHERE e.event_type = 2 AND s.event_type = 1 AND s.priority > e.priority AND s.time_us - e.time_us BETWEEN 0 AND 5000000
    AND (s.job_id <> e.job_id OR s.task_index <> e.task_index)
QUALIFY row_number() OVER (
    PARTITION BY e.job_id, e.task_index, e.time_us, e.machine_id ORDER BY s.time_us, s.job_id, s.task_index
) = 1
