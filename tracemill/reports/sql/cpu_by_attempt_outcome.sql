WITH outcomes AS (
    SELECT job_id, task_index, cpu_rate * (end_us - start_us) / 1e6 AS seconds,
        (SELECT min([time_us, event_type])[2]::INT FROM task_events e
            WHERE e.job_id = u.job_id AND e.task_index = u.task_index AND event_type BETWEEN 2 AND 6
            AND time_us > start_us AND time_us < 9223372036854775807) AS end_type
    FROM task_usage u WHERE cpu_rate IS NOT NULL AND start_us < end_us AND end_us < 9223372036854775807
)
SELECT end_type, count(*) AS usage_rows, count(DISTINCT (job_id, task_index)) AS tasks, sum(seconds) AS cpu_seconds,
    sum(seconds) / nullif(sum(sum(seconds)) OVER (), 0) AS share
FROM outcomes GROUP BY end_type
