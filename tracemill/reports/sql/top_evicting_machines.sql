WITH counts AS (
    SELECT time_us // 3600000000 AS hour_no, machine_id, count(DISTINCT (job_id, task_index, time_us)) AS evictions
    FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL AND time_us < 9223372036854775807 GROUP BY ALL
)
SELECT hour_no, (row_number() OVER (PARTITION BY hour_no ORDER BY evictions DESC, machine_id))::INT AS place,
    machine_id,
    evictions, evictions / sum(evictions) OVER (PARTITION BY hour_no) AS share
FROM counts QUALIFY place <= 10
