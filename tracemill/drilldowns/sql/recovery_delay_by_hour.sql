WITH recoveries AS (
    SELECT time_us, lead(time_us) OVER w - time_us AS delay
    FROM task_events WHERE event_type IN (1, 3) AND machine_id IS NOT NULL AND time_us < 9223372036854775807
    WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id::VARCHAR)
    QUALIFY event_type = 3 AND lead(event_type) OVER w = 1
)
SELECT time_us // 3600000000 AS hour_no, count(*) AS n, avg(delay) AS mean_us, stddev_pop(delay) AS std_us,
    min(delay) AS min_us, max(delay) AS max_us
FROM recoveries GROUP BY hour_no
