SELECT time_us, count(*) AS evictions, (sum(count(*)) OVER (ORDER BY time_us))::BIGINT AS cumulative_evictions
FROM task_events WHERE event_type = 2 AND time_us < 9223372036854775807 GROUP BY time_us
