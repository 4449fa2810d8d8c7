WITH events AS (
    SELECT job_id, task_index, time_us, event_type, max(priority) AS priority
    FROM task_events WHERE event_type BETWEEN 0 AND 6 AND time_us < 9223372036854775807 GROUP BY ALL
), waits AS (
    SELECT priority, lead(time_us) OVER w - time_us AS us
    FROM events WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type)
    QUALIFY event_type = 0 AND time_us >= 600000000 AND lead(event_type) OVER w = 1
), sorted AS (
    SELECT priority, count(*) AS waits, avg(us) AS mean_us, list(us ORDER BY us) AS lengths FROM waits GROUP BY priority
)
SELECT priority, waits, mean_us, lengths[(50 * waits + 99) // 100] AS p50_us,
    lengths[(95 * waits + 99) // 100] AS p95_us,
    lengths[(99 * waits + 99) // 100] AS p99_us, lengths[waits] AS max_us
FROM sorted
