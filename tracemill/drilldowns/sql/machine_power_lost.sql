WITH spans AS (
    SELECT machine_id,
        cpus * (greatest(coalesce(lead(time_us) OVER w, max(time_us) OVER ()), 600000000)
            - greatest(time_us, 600000000)) AS cpu_time,
        coalesce(last_value(if(event_type IN (0, 1), event_type, NULL) IGNORE NULLS) OVER w, 0) = 1 AS is_off,
        bool_or(event_type = 0) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS comes_back
    FROM (SELECT DISTINCT machine_id, time_us, event_type, cpus FROM machine_events)
    WHERE cpus IS NOT NULL AND time_us < 9223372036854775807
    WINDOW w AS (PARTITION BY machine_id ORDER BY time_us, event_type, cpus)
)
SELECT machine_id, 100 * sum(if(is_off, cpu_time, 0)) / nullif(sum(cpu_time), 0) AS power_lost_pct
FROM spans WHERE comes_back OR NOT is_off GROUP BY machine_id
