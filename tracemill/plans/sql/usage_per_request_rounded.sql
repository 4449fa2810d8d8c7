WITH requests AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_request), avg(memory_request), avg(disk_space_request)]) AS request
    FROM task_events GROUP BY job_id, task_index
), usages AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_rate), avg(canonical_memory_usage), avg(local_disk_space_usage)]) AS used
    FROM task_usage GROUP BY job_id, task_index
), pairs AS (
    SELECT resource,
        round(request::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS requested,
        round(used::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS used
    FROM requests JOIN usages USING (job_id, task_index, resource)
)
SELECT resource, requested, avg(used) AS mean_used, stddev_pop(used) AS std_used FROM pairs GROUP BY ALL
