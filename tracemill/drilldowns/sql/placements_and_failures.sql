SELECT job_id, task_index, time_us, event_type, machine_id FROM task_events
WHERE event_type IN (1, 3) AND machine_id IS NOT NULL AND time_us < 9223372036854775807
