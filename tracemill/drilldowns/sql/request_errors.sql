WITH requests AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_request), avg(memory_request), avg(disk_space_request)]) AS x
    FROM task_events GROUP BY job_id, task_index
), usages AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_rate), avg(canonical_memory_usage), avg(local_disk_space_usage)]) AS y
    FROM task_usage GROUP BY job_id, task_index
)
SELECT job_id, resource, avg(y - x) AS bias, avg(abs(y - x)) AS mean_error, sqrt(avg((y - x) * (y - x))) AS rms_error,
    sum(y) / nullif(sum(x), 0) AS used_per_requested, count(*) FILTER (y > x) AS tasks_over
FROM requests JOIN usages USING (job_id, task_index, resource) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
