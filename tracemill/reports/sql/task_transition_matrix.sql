WITH pairs AS (
    SELECT event_type AS from_type, lead(event_type) OVER w AS to_type, lead(time_us) OVER w - time_us AS gap,
        lead(machine_id) OVER w <> machine_id AS has_moved
    FROM (SELECT DISTINCT job_id, task_index, time_us, event_type, machine_id FROM task_events)
    WHERE time_us < 9223372036854775807
    WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST)
)
SELECT from_type, to_type, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
    avg(gap) AS mean_gap_us, max(gap) AS max_gap_us, count(*) FILTER (has_moved) AS moved
FROM pairs WHERE from_type <> to_type GROUP BY from_type, to_type
