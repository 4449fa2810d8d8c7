WITH endings AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY time_us, event_type)
        - row_number() OVER (PARTITION BY job_id, task_index, event_type ORDER BY time_us) AS streak
    FROM (SELECT DISTINCT job_id, task_index, time_us, event_type FROM task_events)
    WHERE event_type BETWEEN 2 AND 6 AND time_us < 9223372036854775807
)
SELECT job_id, task_index, min(time_us) AS first_us, max(time_us) AS last_us, count(DISTINCT time_us) AS failures,
    count(DISTINCT machine_id) AS machines
FROM endings JOIN task_events USING (job_id, task_index, time_us, event_type)
WHERE event_type = 3 GROUP BY job_id, task_index, streak HAVING failures >= 3
