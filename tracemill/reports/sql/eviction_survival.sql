WITH events AS (
    SELECT job_id, task_index, time_us, event_type, max(scheduling_class) AS scheduling_class
    FROM task_events WHERE event_type BETWEEN 1 AND 6 AND time_us < 9223372036854775807 GROUP BY ALL
), attempts AS (
    SELECT scheduling_class, lead(event_type) OVER w AS end_type,
        (coalesce(lead(time_us) OVER w, max(time_us) OVER ()) - time_us) // 60000000 AS length_minutes
    FROM events WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type)
    QUALIFY event_type = 1 AND time_us >= 600000000 AND scheduling_class IS NOT NULL
), steps AS (
    SELECT *, (SELECT count(*) FROM attempts a
        WHERE a.scheduling_class = e.scheduling_class AND a.length_minutes >= e.length_minutes) AS at_risk
    FROM (SELECT scheduling_class, length_minutes, count(*) AS evicted FROM attempts WHERE end_type = 2 GROUP BY ALL) e
)
SELECT *, product(1 - evicted / at_risk) OVER (PARTITION BY scheduling_class ORDER BY length_minutes) AS survival
FROM steps
