WITH ticks AS (
    SELECT unnest(generate_series(600000000, max(time_us), 300000000)) AS tick_us
    FROM task_events WHERE time_us < 9223372036854775807
), states AS (
    SELECT tick_us, max([time_us, event_type])[2] AS state
    FROM ticks JOIN task_events ON time_us <= tick_us WHERE event_type BETWEEN 0 AND 6
    GROUP BY tick_us, job_id, task_index
)
SELECT tick_us, count(*) FILTER (state = 0) AS pending, count(*) FILTER (state = 1) AS running,
    count(*) FILTER (state > 1) AS ended
FROM ticks LEFT JOIN states USING (tick_us) GROUP BY tick_us
