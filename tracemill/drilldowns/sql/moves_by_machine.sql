WITH recoveries AS (
    SELECT machine_id, lead(machine_id) OVER w <> machine_id AS has_moved
    FROM task_events WHERE event_type IN (1, 3) AND machine_id IS NOT NULL AND time_us < 9223372036854775807
    WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id::VARCHAR)
    QUALIFY event_type = 3 AND lead(event_type) OVER w = 1
)
SELECT machine_id, count(*) AS n, count(*) FILTER (has_moved) AS moved, 100 * moved / n AS moved_pct
FROM recoveries GROUP BY machine_id
