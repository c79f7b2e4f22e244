-- Assigned people's names per task version, in array order, via DuckDB's JSON functions.
WITH t AS (
    SELECT DISTINCT CAST(id AS BIGINT) AS task_id, updated_at, assigned FROM tasks
), elems AS (
    SELECT task_id, updated_at, assigned,
           CASE WHEN json_valid(assigned) AND json_type(assigned) = 'ARRAY'
                THEN json_extract_string(assigned, '$[*]') ELSE [] END AS items
    FROM t
), exploded AS (
    SELECT task_id, updated_at, generate_subscripts(items, 1) AS pos, unnest(items) AS item FROM elems
), named AS (
    SELECT e.task_id, e.updated_at, e.pos, p.first_name || ' ' || p.last_name AS name
    FROM exploded e JOIN people p ON p.id = TRY_CAST(trim(e.item) AS BIGINT)
)
SELECT e.task_id, e.updated_at,
       (SELECT string_agg(n.name, ', ' ORDER BY n.pos) FROM named n
         WHERE n.task_id = e.task_id AND n.updated_at = e.updated_at AND n.name IS NOT NULL) AS assigned_users,
       CAST(len(e.items) AS INTEGER) AS assignee_count
FROM elems e
