SELECT machine_id, avg(cpus) AS cpus, avg(memory) AS memory FROM machine_events
WHERE machine_id IN (SELECT machine_id FROM task_events WHERE event_type = 2) GROUP BY machine_id
