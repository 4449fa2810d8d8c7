SELECT job_id, task_index, job_id % 5 = 0 AS held_out, avg(cpu_rate) AS cpu_used
FROM task_usage SEMI JOIN (SELECT * FROM task_events WHERE cpu_request IS NOT NULL) USING (job_id, task_index)
WHERE cpu_rate IS NOT NULL GROUP BY ALL
