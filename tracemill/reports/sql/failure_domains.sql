WITH RECURSIVE links AS (
    SELECT job_id, machine_id FROM task_events WHERE event_type = 3 AND machine_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT (task_index, time_us)) >= 2
), edges AS (
    SELECT 'job' AS kind, job_id AS member_id, 'machine' AS other_kind, machine_id AS other_id FROM links
    UNION ALL
    SELECT 'machine', machine_id, 'job', job_id FROM links
), reached AS (
    SELECT 'job' AS kind, job_id AS member_id, job_id AS origin FROM links
    UNION
    SELECT other_kind, other_id, origin FROM reached JOIN edges USING (kind, member_id)
), members AS (
    SELECT kind, member_id, min(origin) AS domain_id FROM reached GROUP BY ALL
)
SELECT *, count(*) FILTER (kind = 'job') OVER w AS domain_jobs,
    count(*) FILTER (kind = 'machine') OVER w AS domain_machines
FROM members WINDOW w AS (PARTITION BY domain_id)
