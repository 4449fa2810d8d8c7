WITH RECURSIVE pairs AS (
    SELECT job_id, machine_id, count(DISTINCT (task_index, time_us)) FILTER (event_type = 1) AS n,
        count(DISTINCT (task_index, time_us)) FILTER (event_type = 3) AS f
    FROM task_events WHERE machine_id IS NOT NULL GROUP BY ALL HAVING n > 0
), fits AS (
    SELECT DISTINCT 0 AS pass, machine_id, NULL::DOUBLE AS expected, 1::DOUBLE AS factor FROM pairs
    UNION ALL
    SELECT pass + 1, machine_id, sum(n * rate), (1 + sum(f)) / (1 + sum(n * rate))
    FROM (
        SELECT *, sum(f) OVER (PARTITION BY job_id) / sum(n * factor) OVER (PARTITION BY job_id) AS rate
        FROM fits JOIN pairs USING (machine_id) WHERE pass < 10
    )
    GROUP BY pass, machine_id
)
SELECT machine_id, sum(n)::BIGINT AS placements, sum(f)::BIGINT AS failures, expected, factor
FROM fits JOIN pairs USING (machine_id) WHERE pass = 10 GROUP BY ALL
