SELECT job_id, task_index, min(time_us) OVER (PARTITION BY job_id, task_index) AS first_us, time_us AS last_us,
    event_type, machine_id, priority
FROM task_events WHERE time_us < 9223372036854775807
QUALIFY row_number() OVER (
    PARTITION BY job_id, task_index ORDER BY time_us DESC, event_type DESC, machine_id DESC NULLS LAST, priority DESC
) = 1
