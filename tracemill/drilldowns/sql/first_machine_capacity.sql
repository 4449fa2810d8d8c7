SELECT machine_id, first(cpus ORDER BY time_us, event_type, cpus) AS cpus
FROM machine_events WHERE cpus IS NOT NULL GROUP BY machine_id
