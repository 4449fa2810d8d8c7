WITH switches AS (
    SELECT DISTINCT machine_id, time_us, event_type FROM machine_events
    WHERE event_type IN (0, 1) AND time_us < 9223372036854775807
), starts AS (
    SELECT machine_id, time_us AS start_us FROM switches
    QUALIFY event_type = 1 AND lag(event_type, 1, 0) OVER (PARTITION BY machine_id ORDER BY time_us, event_type) = 0
), outages AS (
    SELECT *, (SELECT min(time_us) FROM switches a
        WHERE a.machine_id = s.machine_id AND a.event_type = 0 AND a.time_us > s.start_us) AS end_us
    FROM starts s
)
SELECT *, end_us - start_us AS duration_us,
    (SELECT count(DISTINCT (job_id, task_index, time_us)) FROM task_events e
        WHERE e.machine_id = o.machine_id AND event_type = 2
        AND time_us >= start_us AND time_us < coalesce(end_us, 9223372036854775807)) AS evictions
FROM outages o
