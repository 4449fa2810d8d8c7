WITH loads AS (
    SELECT machine_id, start_us // 300000000 * 300000000 AS w,
        sum(cpu_rate * (end_us - start_us)) / 300000000 AS cpu_load
    FROM task_usage WHERE cpu_rate IS NOT NULL AND start_us < end_us AND end_us < 9223372036854775807 GROUP BY ALL
)
SELECT machine_id, w AS window_start_us, w >= min(w) OVER () + 0.75 * (max(w) OVER () - min(w) OVER ()) AS held_out,
    cpu_load
FROM loads WHERE (machine_id, w - 300000000) IN (SELECT (machine_id, w) FROM loads)
