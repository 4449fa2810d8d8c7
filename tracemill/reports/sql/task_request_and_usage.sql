WITH requests AS (
    SELECT job_id, task_index, avg(cpu_request) AS cpu_requested, avg(memory_request) AS memory_requested,
        avg(disk_space_request) AS disk_requested
    FROM task_events GROUP BY ALL
), usages AS (
    SELECT job_id, task_index, avg(cpu_rate) AS cpu_used, avg(canonical_memory_usage) AS memory_used,
        avg(local_disk_space_usage) AS disk_used,
        sum(cpu_rate * (end_us - start_us)) FILTER (start_us < end_us)
            / sum(end_us - start_us) FILTER (start_us < end_us AND cpu_rate IS NOT NULL) AS cpu_used_weighted
    FROM task_usage GROUP BY ALL
)
SELECT * FROM requests JOIN usages USING (job_id, task_index)
