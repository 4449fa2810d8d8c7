WITH edges AS (
    SELECT job_id, unnest([start_us, end_us]) AS t, unnest([1, -1]) AS sign, cpu_rate
    FROM task_usage WHERE cpu_rate IS NOT NULL AND start_us < end_us
)
SELECT job_id, t AS start_us, lead(t) OVER w AS end_us, (sum(sum(sign)) OVER w)::BIGINT AS active_rows,
    sum(sum(sign * cpu_rate)) OVER w AS cpu_load
FROM edges GROUP BY job_id, t WINDOW w AS (PARTITION BY job_id ORDER BY t) QUALIFY end_us IS NOT NULL
