WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (
        SELECT job_id, task_index, time_us, event_type, machine_id, max(priority) AS priority
        FROM task_events WHERE machine_id IS NOT NULL AND time_us < 9223372036854775807 GROUP BY ALL
    )
), preemptors AS (
    SELECT e.id, e.time_us AS evict_us, s.job_id, s.task_index, s.time_us AS placed_us
    FROM events e JOIN events s ON s.machine_id = e.machine_id
    WHERE e.event_type = 2 AND s.event_type = 1 AND s.priority > e.priority AND s.time_us - e.time_us BETWEEN 0
        AND 5000000
        AND (s.job_id <> e.job_id OR s.task_index <> e.task_index)
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY s.time_us, s.job_id, s.task_index) = 1
), candidates AS (
    SELECT p.*, e.id AS parent, e.time_us AS parent_us
    FROM preemptors p JOIN events e USING (job_id, task_index) WHERE e.event_type = 2 AND e.time_us < evict_us
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY e.time_us DESC, e.machine_id) = 1
), links AS MATERIALIZED (
    SELECT id, parent FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM events s WHERE s.job_id = c.job_id AND s.task_index = c.task_index
        AND s.event_type = 1 AND s.time_us > parent_us AND s.time_us < placed_us)
), chains AS (
    SELECT id, 0 AS depth, id AS root FROM events WHERE event_type = 2 AND id NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT l.id, depth + 1, root FROM chains c JOIN links l ON l.parent = c.id
)
SELECT e.job_id, e.task_index, e.time_us, e.machine_id, depth, r.job_id AS root_job_id, r.task_index AS root_task_index,
    r.time_us AS root_time_us, r.machine_id AS root_machine_id
FROM chains c JOIN events e ON e.id = c.id JOIN events r ON r.id = c.root
