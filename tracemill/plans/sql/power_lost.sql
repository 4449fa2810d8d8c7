WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time_us, event_type, cpus) AS seq
    FROM machine_events WHERE cpus IS NOT NULL AND time_us < 9223372036854775807
), spans AS (
    SELECT
        e.cpus * (greatest(coalesce(n.time_us, (SELECT max(time_us) FROM events)), 600000000)
            - greatest(e.time_us, 600000000)) AS cpu_time,
        coalesce((SELECT arg_max(s.event_type, s.seq) FROM events s
            WHERE s.machine_id = e.machine_id AND s.seq <= e.seq AND s.event_type IN (0, 1)), 0) = 1 AS is_off,
        EXISTS (SELECT 1 FROM events a
            WHERE a.machine_id = e.machine_id AND a.seq > e.seq AND a.event_type = 0) AS comes_back
    FROM events e LEFT JOIN events n ON n.machine_id = e.machine_id AND n.seq = e.seq + 1
)
SELECT 100 * sum(if(is_off, cpu_time, 0)) / nullif(sum(cpu_time), 0) AS power_lost_pct
FROM spans WHERE comes_back OR NOT is_off
