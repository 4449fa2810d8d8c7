SELECT job_id, task_index, time_us, event_type, machine_id, scheduling_class, cpu_request, memory_request,
    disk_space_request
FROM task_events
WHERE machine_id IS NOT NULL AND scheduling_class IS NOT NULL
    AND cpu_request + memory_request + disk_space_request IS NOT NULL
