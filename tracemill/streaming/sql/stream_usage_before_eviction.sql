SELECT job_id, task_index, machine_id, time_us AS evict_us, cpu_request, start_us, cpu_rate, canonical_memory_usage
FROM task_events JOIN task_usage USING (job_id, task_index, machine_id)
WHERE event_type = 2 AND time_us < 9223372036854775807 AND time_us - start_us BETWEEN 0 AND 600000000
