WITH events AS (
    SELECT machine_id, greatest(time_us, 600000000) AS t, event_type, cpus,
        row_number() OVER (PARTITION BY machine_id ORDER BY time_us, event_type, cpus) AS seq
    FROM (SELECT DISTINCT machine_id, time_us, event_type, cpus FROM machine_events)
    WHERE cpus IS NOT NULL AND time_us < 9223372036854775807
), epochs AS (
    SELECT machine_id, row_number() OVER w - 1 AS epoch_no, t AS start_us,
        coalesce(lead(t) OVER w, (SELECT max(t) FROM events)) AS end_us, cpus
    FROM events WHERE seq = 1 OR event_type = 2 WINDOW w AS (PARTITION BY machine_id ORDER BY seq)
), off_spans AS (
    SELECT machine_id, t AS a,
        coalesce(lead(t) OVER (PARTITION BY machine_id ORDER BY seq), (SELECT max(t) FROM events)) AS b
    FROM events WHERE event_type IN (0, 1) QUALIFY event_type = 1
), measured AS (
    SELECT *, (SELECT coalesce(sum(greatest(least(b, end_us) - greatest(a, start_us), 0)), 0)::BIGINT
        FROM off_spans o WHERE o.machine_id = e.machine_id) AS off_us
    FROM epochs e
)
SELECT machine_id, epoch_no, start_us, end_us, cpus, end_us - start_us - off_us AS on_us, off_us FROM measured
