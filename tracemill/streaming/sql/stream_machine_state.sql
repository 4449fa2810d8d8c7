WITH events AS (
    SELECT * FROM machine_events WHERE time_us < 9223372036854775807
), removals AS (
    SELECT machine_id, time_us, (SELECT min(a.time_us) FROM events a
        WHERE a.machine_id = r.machine_id AND a.event_type = 0 AND a.time_us > r.time_us) AS back_us
    FROM events r WHERE event_type = 1
), completed AS (
    SELECT machine_id, greatest(back_us, 600000000) - greatest(min(time_us), 600000000) AS us
    FROM removals WHERE back_us IS NOT NULL GROUP BY machine_id, back_us
), machines AS (
    SELECT machine_id, max(time_us) AS last_us,
        last(cpus ORDER BY time_us, event_type, cpus) FILTER (cpus IS NOT NULL) AS cpus,
        last(event_type ORDER BY time_us, event_type) FILTER (event_type IN (0, 1)) IS DISTINCT FROM 1 AS is_on
    FROM events GROUP BY machine_id
)
SELECT machine_id, last_us, cpus, is_on, count(us) AS outages, coalesce(sum(us), 0)::BIGINT AS maintenance_us
FROM machines LEFT JOIN completed USING (machine_id) GROUP BY ALL
