SELECT 'job' AS entity, scheduling_class, count(*) AS n FROM job_events GROUP BY scheduling_class
UNION ALL
SELECT 'task', scheduling_class, count(*) FROM task_events GROUP BY scheduling_class
