WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time_us, event_type) AS seq
    FROM machine_events WHERE time_us < 9223372036854775807
), spans AS (
    SELECT e.machine_id,
        greatest(coalesce(n.time_us, (SELECT max(time_us) FROM events)), 600000000)
            - greatest(e.time_us, 600000000) AS us,
        coalesce((SELECT arg_max(s.event_type, s.seq) FROM events s
            WHERE s.machine_id = e.machine_id AND s.seq <= e.seq AND s.event_type IN (0, 1)), 0) = 1 AS is_off,
        EXISTS (SELECT 1 FROM events a
            WHERE a.machine_id = e.machine_id AND a.seq > e.seq AND a.event_type = 0) AS comes_back
    FROM events e LEFT JOIN events n ON n.machine_id = e.machine_id AND n.seq = e.seq + 1
)
SELECT machine_id,
    sum(if(is_off, 0, us))::BIGINT AS on_us,
    sum(if(is_off AND comes_back, us, 0))::BIGINT AS maintenance_us,
    sum(if(is_off AND NOT comes_back, us, 0))::BIGINT AS retired_us,
    on_us / nullif(on_us + maintenance_us, 0) AS availability
FROM spans GROUP BY machine_id
