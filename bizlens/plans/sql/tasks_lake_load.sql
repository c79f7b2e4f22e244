-- One typed row per task version with project, list, stage, people names and clean description.
WITH t AS (SELECT DISTINCT * FROM tasks),
names AS (SELECT id, first_name || ' ' || last_name AS name FROM people),
assigned AS ({task_assignee_names})
SELECT CAST(t.id AS BIGINT) AS task_id, t.ticket AS ticket_number,
       CASE WHEN json_valid(t.project) THEN json_extract_string(t.project, '$.id') END AS project_id,
       CASE WHEN json_valid(t.list) THEN json_extract_string(t.list, '$.name') END AS list_name,
       CASE WHEN json_valid(t.stage) THEN json_extract_string(t.stage, '$.name') END AS stage_name,
       t.title, cr.name AS creator, a.assigned_users,
       CAST(round(t.comments, 0) AS INTEGER) AS comments, t.percent_progress,
       CAST(t.parent_id AS BIGINT) AS parent_task, CAST(round(t.sub_tasks, 0) AS INTEGER) AS sub_tasks,
       TRY_CAST(regexp_extract(t.created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) AS created_at,
       t.start_date,
       TRY_CAST(regexp_extract(t.updated_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) AS updated_at,
       substr(regexp_replace(replace(replace(t.description, '&lt;', '<'), '&gt;', '>'), '<[^>]*>', '', 'g'), 1, 3800) AS description,
       t.completed,
       TRY_CAST(regexp_extract(t.completed_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) AS completed_at,
       cb.name AS completed_by,
       CAST(round(t.estimated_mins, 0) AS INTEGER) AS estimated_mins, CAST(round(t.estimated_hours, 0) AS INTEGER) AS estimated_hours
FROM t
LEFT JOIN names cr ON cr.id = TRY_CAST(trim(CASE WHEN json_valid(t.creator) THEN json_extract_string(t.creator, '$.id') END) AS BIGINT)
LEFT JOIN names cb ON cb.id = t.completed_by
LEFT JOIN assigned a ON a.task_id = CAST(t.id AS BIGINT) AND a.updated_at = t.updated_at
