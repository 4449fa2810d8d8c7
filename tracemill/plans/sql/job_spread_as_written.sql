WITH jobs AS (
    SELECT count(DISTINCT coalesce(machine_id, -1)) AS machines FROM task_events WHERE event_type = 1
    GROUP BY job_id HAVING count(*) > 1
)
SELECT machines, count(*) AS jobs FROM jobs GROUP BY machines
