WITH finishes AS (
    SELECT job_id, task_index, min(time_us) AS finish_us FROM task_events
    WHERE event_type = 4 AND time_us < 9223372036854775807 GROUP BY ALL
), runs AS (
    SELECT job_id, task_index, finish_us - max(time_us) AS run_us
    FROM finishes JOIN task_events USING (job_id, task_index) WHERE event_type = 1 AND time_us <= finish_us
    GROUP BY job_id, task_index, finish_us HAVING max(time_us) >= 600000000
), medians AS (
    SELECT job_id, list(run_us ORDER BY run_us)[(count(*) + 1) // 2] AS median_us FROM runs GROUP BY job_id
    HAVING count(*) >= 5
)
SELECT * FROM runs JOIN medians USING (job_id) WHERE run_us - median_us > median_us
