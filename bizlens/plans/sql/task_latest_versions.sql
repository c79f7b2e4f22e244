-- The newest version of each task (wall-clock updated_at, then progress, then completion text).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY TRY_CAST(regexp_extract(updated_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) DESC NULLS LAST,
                 percent_progress DESC NULLS LAST, completed_at DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM tasks)
)
SELECT id, ticket, title, project, assigned, percent_progress, parent_id, created_at, updated_at, completed_at,
       completed, completed_by
FROM ranked WHERE rn = 1
