WITH interruptions AS (
    SELECT event_type AS cause, coalesce(lead(event_type) OVER w = 1, false) AS recovered,
        CASE WHEN NOT recovered THEN 'none' WHEN lead(machine_id) OVER w = machine_id THEN 'same_machine'
            ELSE 'other_machine' END AS outcome,
        if(recovered, lead(time_us) OVER w - time_us, NULL) AS delay,
        recovered AND lead(event_type, 2) OVER w = event_type AS relapsed
    FROM (SELECT DISTINCT job_id, task_index, time_us, event_type, machine_id FROM task_events)
    WHERE event_type BETWEEN 1 AND 6 AND machine_id IS NOT NULL AND time_us < 9223372036854775807
    WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id)
    QUALIFY event_type IN (2, 3, 6)
)
SELECT cause, outcome, count(*) AS interruptions, avg(delay) AS mean_delay_us,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us, count(*) FILTER (relapsed) AS relapses
FROM interruptions GROUP BY cause, outcome
