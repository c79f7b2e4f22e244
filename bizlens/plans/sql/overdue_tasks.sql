-- Open current tasks whose project ended before 2026-02-26.
SELECT CAST(t.id AS BIGINT) AS task_id, p.id AS project_id, p.end_date,
       CAST(DATE '2026-02-26' - p.end_date AS INTEGER) AS days_overdue
FROM ({task_latest_versions}) t
JOIN projects p ON p.id = TRY_CAST(json_extract_string(t.project, '$.id') AS BIGINT)
WHERE t.completed = false AND p.end_date IS NOT NULL AND p.end_date < DATE '2026-02-26'
