WITH requests AS (
    SELECT job_id, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([max(cpu_request), max(memory_request), max(disk_space_request)]) AS requested
    FROM task_events GROUP BY job_id
), usages AS (
    SELECT job_id, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([cpu_rate, canonical_memory_usage, local_disk_space_usage]) AS used
    FROM task_usage
)
SELECT job_id, resource, requested, count(*) AS samples,
    list(used ORDER BY used)[(95 * count(*) + 99) // 100] AS p95_used,
    max(used) AS peak_used, count(*) FILTER (used > requested) AS samples_over, requested - p95_used AS slack
FROM requests JOIN usages USING (job_id, resource)
WHERE requested IS NOT NULL AND used IS NOT NULL GROUP BY job_id, resource, requested
