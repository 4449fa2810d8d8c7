WITH pieces AS (
    SELECT *, least(end_us, w + 300000000) - greatest(start_us, w) AS us
    FROM (
        SELECT *, unnest(range(start_us // 300000000 * 300000000, end_us, 300000000)) AS w
        FROM task_usage WHERE start_us < end_us AND end_us < 9223372036854775807
    )
), windows AS (
    SELECT w AS window_start_us, coalesce(sum(cpu_rate * us), 0) / 300000000 AS cpu_load,
        coalesce(sum(canonical_memory_usage * us), 0) / 300000000 AS memory_load,
        count(DISTINCT (job_id, task_index)) AS tasks, count(DISTINCT machine_id) AS machines
    FROM pieces GROUP BY w
)
SELECT *, sum(cpu_load) OVER (ORDER BY window_start_us RANGE 3300000000 PRECEDING) / 12 AS cpu_load_hour FROM windows
