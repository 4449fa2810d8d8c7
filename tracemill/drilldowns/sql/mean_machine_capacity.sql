SELECT machine_id, avg(cpus) AS cpus, avg(memory) AS memory FROM machine_events GROUP BY machine_id
