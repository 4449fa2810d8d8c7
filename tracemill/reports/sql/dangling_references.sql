WITH mentions AS (
    SELECT 'task_job' AS check_name, 'job' AS kind, [job_id] AS key FROM task_events
    UNION ALL SELECT 'task_machine', 'machine', [machine_id] FROM task_events WHERE machine_id IS NOT NULL
    UNION ALL SELECT 'usage_machine', 'machine', [machine_id] FROM task_usage
    UNION ALL SELECT 'attribute_machine', 'machine', [machine_id] FROM machine_attributes
    UNION ALL SELECT 'usage_task', 'task', [job_id, task_index] FROM task_usage
    UNION ALL SELECT 'constraint_task', 'task', [job_id, task_index] FROM task_constraints
), known AS (
    SELECT 'job' AS kind, [job_id] AS key, true AS is_known FROM job_events
    UNION SELECT 'machine', [machine_id], true FROM machine_events
    UNION SELECT 'task', [job_id, task_index], true FROM task_events
), checks AS (
    SELECT unnest(['task_job', 'task_machine', 'usage_machine', 'attribute_machine', 'usage_task',
        'constraint_task']) AS check_name
)
SELECT check_name, count(key) AS checked_rows, count(key) FILTER (is_known IS NULL) AS dangling_rows,
    count(DISTINCT key) FILTER (is_known IS NULL) AS dangling_keys
FROM checks LEFT JOIN mentions USING (check_name) LEFT JOIN known USING (kind, key) GROUP BY check_name
