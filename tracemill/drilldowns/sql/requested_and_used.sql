WITH requests AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_request), avg(memory_request), avg(disk_space_request)]) AS requested
    FROM task_events GROUP BY job_id, task_index
), usages AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_rate), avg(canonical_memory_usage), avg(local_disk_space_usage)]) AS used
    FROM task_usage GROUP BY job_id, task_index
)
SELECT * FROM requests JOIN usages USING (job_id, task_index, resource) WHERE requested IS NOT NULL AND used IS NOT NULL
