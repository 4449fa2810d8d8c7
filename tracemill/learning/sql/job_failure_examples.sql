SELECT job_id, job_id % 5 = 0 AS held_out,
    last(event_type ORDER BY time_us, event_type) FILTER (event_type BETWEEN 2 AND 6) = 3 AS failed
FROM job_events WHERE time_us < 9223372036854775807
GROUP BY job_id HAVING bool_or(event_type = 0) AND failed IS NOT NULL
