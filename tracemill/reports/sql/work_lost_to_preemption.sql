WITH events AS (
    SELECT job_id, task_index, time_us, event_type, machine_id, max(priority) AS priority
    FROM task_events WHERE event_type BETWEEN 1 AND 6 AND time_us < 9223372036854775807 GROUP BY ALL
), runs AS (
    SELECT job_id, task_index, machine_id, lead(time_us) OVER w AS end_us,
        greatest(end_us, 600000000) - greatest(time_us, 600000000) AS us
    FROM events WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST)
    QUALIFY event_type = 1 AND lead(event_type) OVER w = 2
), evictions AS (
    SELECT *, coalesce((SELECT us FROM runs r WHERE r.job_id = e.job_id AND r.task_index = e.task_index
        AND r.machine_id = e.machine_id AND end_us = time_us), 0) AS lost_us
    FROM events e WHERE event_type = 2
), pairs AS (
    SELECT s.job_id, e.job_id AS victim, lost_us
    FROM evictions e JOIN events s ON s.machine_id = e.machine_id
    WHERE s.event_type = 1 AND s.priority > e.priority AND s.time_us - e.time_us BETWEEN 0 AND 5000000
        AND (s.job_id <> e.job_id OR s.task_index <> e.task_index)
    QUALIFY row_number() OVER (
        PARTITION BY e.job_id, e.task_index, e.time_us, e.machine_id ORDER BY s.time_us, s.job_id, s.task_index
    ) = 1
)
SELECT job_id, count(*) AS evictions, count(DISTINCT victim) AS jobs_hit, sum(lost_us) / 1e6 AS lost_seconds
FROM pairs GROUP BY job_id
