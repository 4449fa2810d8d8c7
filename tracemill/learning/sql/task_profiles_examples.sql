SELECT job_id, task_index, avg(cpu_rate) AS cpu_used, avg(canonical_memory_usage) AS memory_used
FROM task_usage GROUP BY job_id, task_index HAVING cpu_used IS NOT NULL AND memory_used IS NOT NULL
