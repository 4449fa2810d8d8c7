WITH requests AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_request), avg(memory_request), avg(disk_space_request)]) AS x
    FROM task_events GROUP BY job_id, task_index
), usages AS (
    SELECT job_id, task_index, unnest(['cpu', 'mem', 'disk']) AS resource,
        unnest([avg(cpu_rate), avg(canonical_memory_usage), avg(local_disk_space_usage)]) AS y
    FROM task_usage GROUP BY job_id, task_index
), ranked AS (
    SELECT resource, x, y, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM requests JOIN usages USING (job_id, task_index, resource) WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW by_x AS (PARTITION BY resource ORDER BY x), by_y AS (PARTITION BY resource ORDER BY y)
)
SELECT resource, count(*) AS tasks, count(*) FILTER (y > x) AS over_request,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman,
    CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope, avg(y) - slope * avg(x) AS intercept
FROM ranked GROUP BY resource
