SELECT time_us, machine_id, event_type FROM machine_events WHERE time_us < 9223372036854775807 ORDER BY ALL DESC LIMIT 1
