SELECT job_id, task_index, time_us, event_type AS from_type, lead(event_type) OVER w AS to_type,
    lead(time_us) OVER w - time_us AS delay_us, machine_id AS from_machine_id, lead(machine_id) OVER w AS to_machine_id,
    lead(machine_id) OVER w <> machine_id AS moved
FROM task_events WHERE time_us < 9223372036854775807
WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST)
QUALIFY from_type <> to_type
