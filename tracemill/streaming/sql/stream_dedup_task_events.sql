SELECT DISTINCT * FROM task_events
