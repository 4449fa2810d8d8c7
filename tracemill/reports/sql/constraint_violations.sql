WITH placements AS (
    SELECT DISTINCT job_id, task_index, time_us, machine_id,
        (SELECT max(c.time_us) FROM task_constraints c
            WHERE c.job_id = e.job_id AND c.task_index = e.task_index AND c.time_us <= e.time_us) AS stated_us
    FROM task_events e WHERE event_type = 1 AND machine_id IS NOT NULL
), checks AS (
    SELECT p.*, comparison_operator, coalesce(c.attribute_value, '') AS wanted,
        coalesce((SELECT last(if(a.attribute_deleted, NULL, a.attribute_value)
                ORDER BY a.time_us, a.attribute_deleted, a.attribute_value NULLS FIRST)
            FROM machine_attributes a
            WHERE a.machine_id = p.machine_id AND a.attribute_name = c.attribute_name AND a.time_us <= p.time_us),
                '') AS found
    FROM placements p JOIN (SELECT DISTINCT * FROM task_constraints) c
        ON c.job_id = p.job_id AND c.task_index = p.task_index AND c.time_us = p.stated_us
), numbers AS (
    SELECT *, if(regexp_full_match(found, '[0-9]{1,18}'), found, '0')::BIGINT
        - if(regexp_full_match(wanted, '[0-9]{1,18}'), wanted, '0')::BIGINT AS excess
    FROM checks
)
SELECT job_id, task_index, time_us, machine_id, count(*) AS conditions,
    count(*) FILTER (CASE comparison_operator WHEN 0 THEN found <> wanted WHEN 1 THEN found = wanted
        WHEN 2 THEN excess >= 0 WHEN 3 THEN excess <= 0 END) AS broken
FROM numbers GROUP BY ALL HAVING broken > 0
