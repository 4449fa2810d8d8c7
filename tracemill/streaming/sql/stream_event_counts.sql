SELECT time_us // 300000000 * 300000000 AS window_start_us, scheduling_class, event_type, count(*) AS n
FROM task_events WHERE time_us < 9223372036854775807 GROUP BY ALL
