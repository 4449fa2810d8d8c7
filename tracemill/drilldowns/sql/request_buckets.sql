SELECT requested, count(*) AS tasks, printf('%.2f', requested)::DOUBLE AS exact_bucket,
    round(requested::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS half_up_bucket
FROM (SELECT avg(cpu_request) AS requested FROM task_events GROUP BY job_id, task_index)
WHERE requested IS NOT NULL GROUP BY requested
