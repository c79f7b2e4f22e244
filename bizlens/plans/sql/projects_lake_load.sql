-- One flattened row per project with names resolved.
WITH names AS (SELECT id, first_name || ' ' || last_name AS name FROM people),
items AS (
    SELECT id, CASE WHEN json_valid(assigned) AND json_type(assigned) = 'ARRAY'
                    THEN json_extract_string(assigned, '$[*]') ELSE [] END AS items
    FROM projects
), exploded AS (
    SELECT id, generate_subscripts(items, 1) AS pos, unnest(items) AS item FROM items
), assigned AS (
    SELECT e.id, string_agg(n.name, ', ' ORDER BY e.pos) AS assigned_users
    FROM exploded e JOIN names n ON n.id = TRY_CAST(trim(e.item) AS BIGINT)
    WHERE n.name IS NOT NULL GROUP BY e.id
)
SELECT p.id AS project_id, substr(p.title, 1, 1000) AS title,
       TRY_CAST(regexp_extract(p.created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) AS created_at,
       substr(cr.name, 1, 1000) AS creator, substr(mg.name, 1, 1000) AS manager, a.assigned_users,
       substr(CASE WHEN json_valid(p.category) THEN json_extract_string(p.category, '$.name') END, 1, 1000) AS category,
       p.start_date, p.end_date,
       TRY_CAST(regexp_extract(p.updated_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) AS updated_at,
       p.description
FROM projects p
LEFT JOIN names cr ON cr.id = TRY_CAST(trim(CASE WHEN json_valid(p.creator) THEN json_extract_string(p.creator, '$.id') END) AS BIGINT)
LEFT JOIN names mg ON mg.id = TRY_CAST(trim(CASE WHEN json_valid(p.manager) THEN json_extract_string(p.manager, '$.id') END) AS BIGINT)
LEFT JOIN assigned a ON a.id = p.id
