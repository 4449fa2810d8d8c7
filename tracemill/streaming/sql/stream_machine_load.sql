SELECT machine_id, window_start_us, count(*) AS usage_rows, sum(cpu_rate * (end_us - start_us)) / 1e6 AS cpu_seconds,
    max(cpu_rate) AS max_cpu_rate
FROM (
    SELECT *, (start_us // 300000000 - unnest([0, 1, 2])) * 300000000 AS window_start_us
    FROM task_usage WHERE cpu_rate IS NOT NULL AND start_us < end_us AND end_us < 9223372036854775807
)
GROUP BY ALL
