SELECT job_id, task_index, time_us AS fail_us, lead(time_us) OVER w - time_us AS delay_us,
    machine_id AS from_machine_id,
    lead(machine_id) OVER w AS to_machine_id, lead(machine_id) OVER w <> machine_id AS moved
FROM task_events WHERE event_type IN (1, 3) AND machine_id IS NOT NULL AND time_us < 9223372036854775807
WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id::VARCHAR)
QUALIFY event_type = 3 AND lead(event_type) OVER w = 1
