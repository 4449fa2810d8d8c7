WITH jobs AS (
    SELECT count(DISTINCT machine_id) AS machines FROM task_events WHERE event_type = 1
    GROUP BY job_id HAVING count(DISTINCT task_index) > 1
)
SELECT machines, count(*) AS jobs FROM jobs GROUP BY machines
