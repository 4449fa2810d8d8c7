SELECT start_us // 3600000000 AS hour_no, count(*) AS rows_kept, sum(copies - 1)::BIGINT AS rows_dropped,
    count(DISTINCT (job_id, task_index)) AS tasks, coalesce(sum(cpu_rate), 0) AS cpu_rate_sum
FROM (SELECT *, count(*) AS copies FROM task_usage GROUP BY ALL) GROUP BY hour_no
