SELECT job_id, task_index, time_us AS start_us, job_id % 5 = 0 AS held_out,
    lead(event_type) OVER (PARTITION BY job_id, task_index ORDER BY time_us, event_type) = 2 AS evicted
FROM (SELECT DISTINCT job_id, task_index, time_us, event_type FROM task_events)
WHERE event_type BETWEEN 1 AND 6 AND time_us < 9223372036854775807
QUALIFY event_type = 1 AND evicted IS NOT NULL
