SELECT scheduling_class, job_id, count(DISTINCT task_index) AS evicted
FROM task_events WHERE event_type = 2 AND scheduling_class IS NOT NULL GROUP BY ALL
