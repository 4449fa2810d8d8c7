SELECT printf('%.2f', assigned_memory_usage)::DOUBLE AS granted, count(*) AS samples,
    avg(canonical_memory_usage) AS mean_used, stddev_pop(canonical_memory_usage) AS std_used
FROM task_usage WHERE assigned_memory_usage IS NOT NULL AND canonical_memory_usage IS NOT NULL GROUP BY ALL
