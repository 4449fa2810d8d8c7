SELECT scheduling_class, priority, count(DISTINCT (job_id, task_index)) AS tasks,
    count(DISTINCT (job_id, task_index)) FILTER (event_type = 2) AS evicted, evicted / tasks AS probability
FROM task_events WHERE scheduling_class IS NOT NULL GROUP BY CUBE (scheduling_class, priority) HAVING count(*) > 0
