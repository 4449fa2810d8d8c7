SELECT 'machine' AS entity, event_type, count(*) AS n FROM machine_events GROUP BY event_type
UNION ALL SELECT 'job', event_type, count(*) FROM job_events GROUP BY event_type
UNION ALL SELECT 'task', event_type, count(*) FROM task_events GROUP BY event_type
