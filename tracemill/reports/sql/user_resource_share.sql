WITH users AS (
    SELECT user_hash, count(DISTINCT job_id) AS jobs,
        coalesce(sum(cpu_rate * (end_us - start_us)), 0) / 1e6 AS cpu_seconds,
        coalesce(sum(canonical_memory_usage * (end_us - start_us)), 0) / 1e6 AS memory_seconds
    FROM task_usage
    LEFT JOIN (SELECT job_id, min(user_hash) AS user_hash FROM job_events GROUP BY job_id) USING (job_id)
    WHERE start_us < end_us AND end_us < 9223372036854775807 GROUP BY user_hash
), shares AS (
    SELECT *, cpu_seconds / nullif(sum(cpu_seconds) OVER (), 0) AS cpu_share FROM users
)
SELECT *, sum(cpu_share) OVER (ORDER BY cpu_seconds DESC, user_hash NULLS FIRST) AS cumulative_share FROM shares
