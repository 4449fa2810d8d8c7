WITH firsts AS (
    SELECT platform_id, cpus, memory FROM machine_events WHERE cpus IS NOT NULL AND memory IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY machine_id ORDER BY time_us, event_type, cpus, memory, platform_id NULLS FIRST
    ) = 1
)
SELECT (3 - grouping(platform_id) - grouping(cpus) - grouping(memory))::INT AS depth, platform_id, cpus, memory,
    count(*) AS machines, sum(cpus) AS total_cpus, sum(memory) AS total_memory
FROM firsts GROUP BY ROLLUP (platform_id, cpus, memory) HAVING count(*) > 0
