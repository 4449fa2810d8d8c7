WITH events AS (
    SELECT job_id, task_index, time_us, event_type, machine_id, coalesce(max(cpu_request), 0) AS request
    FROM task_events WHERE event_type BETWEEN 1 AND 6 AND time_us < 9223372036854775807 GROUP BY ALL
), attempts AS (
    SELECT machine_id, request, time_us AS a, coalesce(lead(time_us) OVER w, max(time_us) OVER ()) AS b
    FROM events WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST)
    QUALIFY event_type = 1 AND machine_id IS NOT NULL AND a < b
), segments AS (
    SELECT *, lead(t) OVER (PARTITION BY machine_id ORDER BY t) - t AS us
    FROM (SELECT DISTINCT machine_id, unnest([a, b]) AS t FROM attempts)
), booked AS (
    SELECT machine_id, t, us, count(*) AS tasks, sum(request) AS booked
    FROM segments JOIN attempts USING (machine_id) WHERE a <= t AND b > t GROUP BY ALL
)
SELECT machine_id, max(tasks) AS peak_tasks, max(booked) AS peak_booked, capacity,
    sum((booked > capacity)::INT * us)::BIGINT AS overcommitted_us
FROM booked LEFT JOIN (SELECT machine_id, avg(cpus) AS capacity FROM machine_events GROUP BY ALL) USING (machine_id)
GROUP BY ALL
