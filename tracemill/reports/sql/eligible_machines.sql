WITH conditions AS (
    SELECT DISTINCT * FROM task_constraints QUALIFY time_us = max(time_us) OVER (PARTITION BY job_id, task_index)
), attributes AS (
    SELECT machine_id, attribute_name,
        last(if(attribute_deleted, NULL, attribute_value) ORDER BY time_us, attribute_deleted,
            attribute_value NULLS FIRST) AS value
    FROM machine_attributes GROUP BY ALL
), checks AS (
    SELECT job_id, task_index, machine_id, comparison_operator, coalesce(attribute_value, '') AS wanted,
        coalesce(value, '') AS found,
        if(regexp_full_match(found, '[0-9]{1,18}'), found, '0')::BIGINT
            - if(regexp_full_match(wanted, '[0-9]{1,18}'), wanted, '0')::BIGINT AS excess
    FROM conditions LEFT JOIN (SELECT DISTINCT machine_id FROM machine_attributes) ON true
    LEFT JOIN attributes USING (machine_id, attribute_name)
), verdicts AS (
    SELECT job_id, task_index, machine_id, count(*) AS conditions,
        bool_and(CASE comparison_operator WHEN 0 THEN found = wanted WHEN 1 THEN found <> wanted
            WHEN 2 THEN excess < 0 WHEN 3 THEN excess > 0 ELSE true END) AS fits
    FROM checks GROUP BY ALL
)
SELECT job_id, task_index, conditions, count(machine_id) FILTER (fits) AS machines FROM verdicts GROUP BY ALL
