WITH evictions AS (
    SELECT DISTINCT job_id, task_index, time_us, machine_id FROM task_events
    WHERE event_type = 2 AND machine_id IS NOT NULL AND time_us < 9223372036854775807
), openings AS (
    SELECT DISTINCT machine_id, time_us AS first_us FROM evictions e
    WHERE NOT EXISTS (SELECT 1 FROM evictions p
        WHERE p.machine_id = e.machine_id AND e.time_us - p.time_us BETWEEN 1 AND 300000000)
)
SELECT e.machine_id, first_us, max(time_us) AS last_us, count(*) AS evictions, count(DISTINCT job_id) AS jobs
FROM evictions e ASOF JOIN openings o ON e.machine_id = o.machine_id AND time_us >= first_us
GROUP BY ALL HAVING count(*) >= 3
