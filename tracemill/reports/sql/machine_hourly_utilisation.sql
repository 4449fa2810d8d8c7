WITH pieces AS (
    SELECT machine_id, hour_no, cpu_rate, greatest(start_us, hour_no * 3600000000) AS start_us,
        least(end_us, (hour_no + 1) * 3600000000) AS end_us
    FROM (
        SELECT *, unnest(generate_series(start_us // 3600000000, (end_us - 1) // 3600000000)) AS hour_no
        FROM task_usage WHERE cpu_rate IS NOT NULL AND start_us < end_us AND end_us < 9223372036854775807
    )
), segments AS (
    SELECT *, lead(a) OVER (PARTITION BY machine_id, hour_no ORDER BY a) AS b
    FROM (SELECT DISTINCT machine_id, hour_no, unnest([start_us, end_us]) AS a FROM pieces)
), busy AS (
    SELECT machine_id, hour_no, a, b, sum(cpu_rate) AS cpu_load
    FROM segments JOIN pieces USING (machine_id, hour_no) WHERE start_us <= a AND end_us > a GROUP BY ALL
)
SELECT machine_id, hour_no, sum(b - a)::BIGINT AS busy_us, sum(cpu_load * (b - a)) / 3600000000 AS mean_load,
    max(cpu_load) AS peak_load, mean_load / nullif(max(capacity), 0) AS mean_utilisation
FROM busy LEFT JOIN (SELECT machine_id, avg(cpus) AS capacity FROM machine_events GROUP BY ALL) USING (machine_id)
GROUP BY machine_id, hour_no
