WITH submissions AS (
    SELECT job_id, time_us, logical_job_name FROM job_events
    WHERE event_type = 0 AND time_us < 9223372036854775807 AND logical_job_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY time_us, logical_job_name) = 1
), costs AS (
    SELECT job_id, coalesce(sum(cpu_rate * (end_us - start_us))
        FILTER (start_us < end_us AND end_us < 9223372036854775807), 0) / 1e6 AS cpu_seconds
    FROM task_usage GROUP BY job_id
)
SELECT logical_job_name, row_number() OVER w AS run_no, job_id, time_us - lag(time_us) OVER w AS gap_us, cpu_seconds,
    cpu_seconds / nullif(avg(cpu_seconds) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS growth
FROM submissions JOIN costs USING (job_id)
WINDOW w AS (PARTITION BY logical_job_name ORDER BY time_us, job_id) QUALIFY run_no > 1
