SELECT DISTINCT job_id, task_index, time_us, machine_id FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL
ORDER BY time_us, machine_id, job_id, task_index
