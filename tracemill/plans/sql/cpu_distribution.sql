WITH firsts AS (
    SELECT cpus FROM machine_events WHERE cpus IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY time_us, event_type, cpus) = 1
)
SELECT cpus, count(*) AS machines FROM firsts GROUP BY cpus
