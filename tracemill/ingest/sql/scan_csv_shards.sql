SELECT * FROM task_usage
