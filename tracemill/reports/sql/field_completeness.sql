WITH filled AS (
    UNPIVOT (
        SELECT 'machine_events' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM machine_events
        UNION ALL BY NAME
        SELECT 'machine_attributes' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM machine_attributes
        UNION ALL BY NAME
        SELECT 'job_events' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM job_events
        UNION ALL BY NAME
        SELECT 'task_events' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM task_events
        UNION ALL BY NAME
        SELECT 'task_constraints' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM task_constraints
        UNION ALL BY NAME
        SELECT 'task_usage' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM task_usage
    ) ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME field_name VALUE filled_rows
)
SELECT table_name, field_name, mandatory, total_rows, total_rows - filled_rows AS null_rows,
    100 * null_rows / nullif(total_rows, 0) AS null_pct
FROM (SELECT *, split_part(file_pattern, '/', 1) AS table_name FROM field_catalog)
JOIN filled USING (table_name, field_name)
