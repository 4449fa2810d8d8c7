SELECT job_id, count(DISTINCT machine_id) AS machines FROM task_events WHERE event_type = 1 GROUP BY job_id
