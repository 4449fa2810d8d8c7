WITH pieces AS (
    SELECT *, unnest(range(start_us // 300000000 * 300000000, end_us, 300000000)) AS w
    FROM task_usage WHERE start_us < end_us AND end_us < 9223372036854775807
), samples AS (
    SELECT machine_id,
        cycles_per_instruction / nullif(avg(cycles_per_instruction) OVER (PARTITION BY job_id), 0) AS slowdown,
        sum(coalesce(cpu_rate, 0) * (least(end_us, w + 300000000) - greatest(start_us, w)))
            OVER (PARTITION BY machine_id, w) / 300000000 AS cpu_load
    FROM pieces
)
SELECT least(floor(10 * cpu_load / capacity), 10)::INT AS band, count(*) AS samples, avg(slowdown) AS mean_slowdown
FROM samples JOIN (SELECT machine_id, avg(cpus) AS capacity FROM machine_events GROUP BY ALL) USING (machine_id)
WHERE capacity > 0 AND slowdown IS NOT NULL GROUP BY band
