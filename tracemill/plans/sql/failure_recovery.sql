WITH pairs AS (
    SELECT event_type, lead(event_type) OVER w AS next_type, lead(time_us) OVER w - time_us AS delay,
        lead(machine_id) OVER w <> machine_id AS has_moved
    FROM task_events WHERE event_type IN (1, 3) AND machine_id IS NOT NULL AND time_us < 9223372036854775807
    WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id::VARCHAR)
)
SELECT count(*) AS n, avg(delay) AS mean_us, stddev_pop(delay) AS std_us, min(delay) AS min_us, max(delay) AS max_us,
    count(*) FILTER (has_moved) AS moved, 100 * moved / nullif(n, 0) AS moved_pct
FROM pairs WHERE event_type = 3 AND next_type = 1
