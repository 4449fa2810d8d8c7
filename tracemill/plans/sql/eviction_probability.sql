SELECT scheduling_class,
    count(DISTINCT (job_id, task_index)) FILTER (event_type = 2) AS evicted,
    count(DISTINCT (job_id, task_index)) AS total,
    printf('%.4f', evicted / total)::DOUBLE AS probability
FROM task_events WHERE scheduling_class IS NOT NULL GROUP BY scheduling_class
