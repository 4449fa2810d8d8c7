WITH requests AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_request), avg(memory_request), avg(disk_space_request)]) AS request
    FROM task_events GROUP BY job_id, task_index
), usages AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_rate), avg(canonical_memory_usage), avg(local_disk_space_usage)]) AS used
    FROM task_usage GROUP BY job_id, task_index
), buckets AS (
    SELECT resource, printf('%.2f', request)::DOUBLE AS bucket, avg(used) AS mean_used, stddev_pop(used) AS std_used
    FROM requests JOIN usages USING (job_id, task_index, resource)
    WHERE request IS NOT NULL AND used IS NOT NULL GROUP BY ALL
)
SELECT resource, list(bucket ORDER BY bucket) AS requests, list(mean_used ORDER BY bucket) AS means,
    list(std_used ORDER BY bucket) AS stds
FROM buckets GROUP BY resource
