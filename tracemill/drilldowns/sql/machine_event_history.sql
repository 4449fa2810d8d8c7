SELECT machine_id,
    row_number() OVER (PARTITION BY machine_id ORDER BY time_us, event_type, cpus NULLS FIRST,
        memory NULLS FIRST) AS seq,
    time_us, event_type, cpus, memory
FROM machine_events
