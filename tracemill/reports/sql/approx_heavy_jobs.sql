SELECT job_id, count(*) AS usage_rows FROM task_usage
GROUP BY job_id HAVING 1000 * count(*) >= (SELECT count(*) FROM task_usage)
