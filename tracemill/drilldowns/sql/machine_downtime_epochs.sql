WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time_us, event_type, cpus) AS seq
    FROM machine_events WHERE cpus IS NOT NULL
), horizon AS (
    SELECT time_us FROM events
    WHERE seq = 2 AND machine_id = (
        SELECT machine_id FROM events
        WHERE seq = 1 ORDER BY time_us DESC, event_type DESC, cpus DESC, machine_id LIMIT 1
    )
), steps AS (
    SELECT machine_id, 0 AS seq, 600000000 AS time_us, false AS turns_off, cpus AS new_cpus FROM events WHERE seq = 1
    UNION ALL
    SELECT machine_id, seq, greatest(time_us, 600000000),
        CASE WHEN time_us < 600000000 OR event_type IN (0, 1) THEN event_type = 1 END,
        CASE WHEN time_us >= 600000000 AND event_type = 2 THEN cpus END
    FROM events
), spans AS (
    SELECT machine_id, new_cpus, count(new_cpus) OVER w - 1 AS epoch_no,
        last_value(turns_off IGNORE NULLS) OVER w AS is_off,
        coalesce(lead(time_us) OVER w, (SELECT time_us FROM horizon)) - time_us AS us
    FROM steps WINDOW w AS (PARTITION BY machine_id ORDER BY seq)
)
SELECT machine_id, epoch_no, max(new_cpus) AS cpus, sum(if(is_off, 0, us))::BIGINT AS on_us,
    sum(if(is_off, us, 0))::BIGINT AS off_us
FROM spans WHERE EXISTS (SELECT 1 FROM horizon) GROUP BY machine_id, epoch_no
