WITH usages AS (
    SELECT * FROM task_usage WHERE end_us < 9223372036854775807
), segments AS (
    SELECT *, lead(t) OVER (PARTITION BY machine_id ORDER BY t) - t AS us
    FROM (SELECT DISTINCT machine_id, unnest([start_us, end_us]) AS t FROM usages)
), presence AS (
    SELECT DISTINCT machine_id, t, us, job_id FROM segments JOIN usages USING (machine_id)
    WHERE start_us <= t AND end_us > t
)
SELECT a.job_id AS job_a, b.job_id AS job_b, sum(us)::BIGINT AS shared_us, count(DISTINCT machine_id) AS machines
FROM presence a JOIN presence b USING (machine_id, t, us)
WHERE a.job_id < b.job_id GROUP BY ALL HAVING shared_us >= 3600000000
