WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time_us, event_type, cpus) AS seq
    FROM machine_events WHERE cpus IS NOT NULL AND time_us < 9223372036854775807
), spans AS (
    SELECT e.cpus, greatest(e.time_us, 600000000) AS a,
        greatest(coalesce(n.time_us, (SELECT max(time_us) FROM events)), 600000000) AS b,
        coalesce((SELECT arg_max(s.event_type, s.seq) FROM events s
            WHERE s.machine_id = e.machine_id AND s.seq <= e.seq AND s.event_type IN (0, 1)), 0) = 1 AS is_off,
        EXISTS (SELECT 1 FROM events r
            WHERE r.machine_id = e.machine_id AND r.seq > e.seq AND r.event_type = 0) AS comes_back
    FROM events e LEFT JOIN events n ON n.machine_id = e.machine_id AND n.seq = e.seq + 1
), hours AS (
    SELECT *, unnest(generate_series(a // 3600000000, (b - 1) // 3600000000)) AS hour_no
    FROM spans WHERE a < b AND (comes_back OR NOT is_off)
), pieces AS (
    SELECT hour_no, is_off,
        cpus * (least(b, (hour_no + 1) * 3600000000) - greatest(a, hour_no * 3600000000)) / 1e6 AS seconds
    FROM hours
)
SELECT hour_no, sum(seconds) AS cpu_seconds, sum(if(is_off, seconds, 0)) AS lost_cpu_seconds,
    100 * lost_cpu_seconds / nullif(cpu_seconds, 0) AS power_lost_pct
FROM pieces GROUP BY hour_no
