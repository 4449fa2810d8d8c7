SELECT job_id, count(*) AS placements, count(DISTINCT task_index) > 1 AS has_several_tasks
FROM task_events WHERE event_type = 1 GROUP BY job_id HAVING count(*) > 1
