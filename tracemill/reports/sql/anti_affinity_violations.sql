WITH stays AS (
    SELECT *, EXISTS (SELECT 1 FROM task_events e
        WHERE e.job_id = u.job_id AND e.task_index = u.task_index AND different_machines_restriction) AS restricted
    FROM task_usage u
)
SELECT job_id, machine_id, a.task_index AS task_a, b.task_index AS task_b,
    min(greatest(a.start_us, b.start_us)) AS first_us
FROM stays a JOIN stays b USING (job_id, machine_id)
WHERE a.task_index < b.task_index AND (a.restricted OR b.restricted)
    AND greatest(a.start_us, b.start_us) < least(a.end_us, b.end_us)
GROUP BY ALL
