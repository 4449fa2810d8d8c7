SELECT 'job' AS entity, scheduling_class, count(DISTINCT job_id) AS n FROM job_events GROUP BY scheduling_class
UNION ALL
SELECT 'task', scheduling_class, count(DISTINCT (job_id, task_index)) FROM task_events GROUP BY scheduling_class
