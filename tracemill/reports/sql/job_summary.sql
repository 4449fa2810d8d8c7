WITH life AS (
    SELECT job_id, min(time_us) FILTER (event_type = 0) AS submit_us,
        max(time_us) FILTER (event_type BETWEEN 2 AND 6) AS end_us,
        last(event_type ORDER BY time_us, event_type) FILTER (event_type BETWEEN 2 AND 6) AS end_type
    FROM job_events WHERE time_us < 9223372036854775807 GROUP BY job_id
), activity AS (
    SELECT job_id, count(DISTINCT task_index) AS tasks, count(DISTINCT machine_id) FILTER (event_type = 1) AS machines,
        count(DISTINCT (task_index, time_us)) FILTER (event_type = 2) AS evictions,
        count(DISTINCT (task_index, time_us)) FILTER (event_type = 3) AS failures
    FROM task_events GROUP BY job_id
), costs AS (
    SELECT job_id, sum(cpu_rate * (end_us - start_us)) / 1e6 AS cpu_seconds
    FROM task_usage WHERE start_us < end_us AND end_us < 9223372036854775807 GROUP BY job_id
)
SELECT job_id, submit_us, end_us, end_type, coalesce(tasks, 0) AS tasks, coalesce(machines, 0) AS machines,
    coalesce(evictions, 0) AS evictions, coalesce(failures, 0) AS failures, coalesce(cpu_seconds, 0) AS cpu_seconds
FROM (SELECT job_id FROM job_events UNION SELECT job_id FROM task_events UNION SELECT job_id FROM task_usage)
LEFT JOIN life USING (job_id) LEFT JOIN activity USING (job_id) LEFT JOIN costs USING (job_id)
