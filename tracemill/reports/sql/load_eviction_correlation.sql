WITH loads AS (
    SELECT machine_id, w, sum(cpu_rate * (least(end_us, w + 300000000) - greatest(start_us, w))) / 300000000 AS x
    FROM (
        SELECT *, unnest(range(start_us // 300000000 * 300000000, end_us, 300000000)) AS w
        FROM task_usage WHERE cpu_rate IS NOT NULL AND start_us < end_us AND end_us < 9223372036854775807
    )
    GROUP BY ALL
), points AS (
    SELECT *, (SELECT count(*) FROM task_events e
        WHERE e.machine_id = l.machine_id AND event_type = 2 AND time_us >= w AND time_us < w + 300000000) AS y
    FROM loads l
)
SELECT machine_id, count(*) AS points, sum(y)::BIGINT AS evictions,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM points GROUP BY machine_id
