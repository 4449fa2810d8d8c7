SELECT tasks, count(*) AS jobs FROM (SELECT count(DISTINCT task_index) AS tasks FROM task_events GROUP BY job_id)
GROUP BY tasks
