SELECT job_id, task_index, count(*) FILTER (event_type = 1) OVER w AS attempt_no, machine_id, time_us AS start_us,
    lead(time_us) OVER w AS end_us, lead(event_type) OVER w AS end_type
FROM (SELECT DISTINCT job_id, task_index, time_us, event_type, machine_id FROM task_events)
WHERE event_type BETWEEN 1 AND 6 AND time_us < 9223372036854775807
WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST)
QUALIFY event_type = 1
