SELECT machine_id, count(*) FILTER (event_type = 1) AS placements, count(*) FILTER (event_type = 2) AS evictions,
    evictions / nullif(placements, 0) AS ratio
FROM (SELECT DISTINCT machine_id FROM machine_events) LEFT JOIN task_events USING (machine_id) GROUP BY machine_id
