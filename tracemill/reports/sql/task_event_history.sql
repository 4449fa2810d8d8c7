SELECT job_id, task_index, row_number() OVER w AS seq, time_us, event_type, machine_id,
    nullif(time_us, 9223372036854775807) - lag(time_us) OVER w AS gap_us
FROM task_events WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST)
