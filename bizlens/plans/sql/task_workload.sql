-- Open and total current tasks per assignee and week of creation.
WITH t AS (
    SELECT id, completed,
           date_trunc('week', TRY_CAST(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP))::DATE AS week,
           CASE WHEN json_valid(assigned) AND json_type(assigned) = 'ARRAY' THEN json_extract_string(assigned, '$[*]') ELSE [] END AS items
    FROM ({task_latest_versions}) v
), pairs AS (
    SELECT DISTINCT p.id AS person_id, p.first_name || ' ' || p.last_name AS person_name, t.week, t.id, t.completed
    FROM (SELECT id, completed, week, unnest(items) AS item FROM t) t
    JOIN people p ON p.id = TRY_CAST(trim(t.item) AS BIGINT)
)
SELECT person_id, any_value(person_name) AS person_name, week, count(*) AS tasks,
       count(*) FILTER (WHERE completed = false) AS open_tasks
FROM pairs GROUP BY person_id, week
