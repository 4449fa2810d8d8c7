WITH spans AS (
    SELECT machine_id, greatest(time_us, 600000000) AS start_us,
        greatest(coalesce(lead(time_us) OVER w, max(time_us) OVER ()), 600000000) AS end_us,
        last_value(if(event_type IN (0, 1), event_type, NULL) IGNORE NULLS) OVER w = 1 AS is_off,
        bool_or(event_type = 0) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS comes_back
    FROM (SELECT DISTINCT machine_id, time_us, event_type FROM machine_events) WHERE time_us < 9223372036854775807
    WINDOW w AS (PARTITION BY machine_id ORDER BY time_us, event_type)
)
SELECT machine_id, start_us, end_us, end_us - start_us AS duration_us,
    CASE WHEN is_off AND comes_back THEN 'maintenance' WHEN is_off THEN 'retired' ELSE 'on' END AS state
FROM spans WHERE start_us < end_us
