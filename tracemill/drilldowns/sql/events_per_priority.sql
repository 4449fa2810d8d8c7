SELECT scheduling_class, priority, count(*) AS n FROM task_events GROUP BY ALL
