-- Completed current tasks: wall-clock hours from creation to completion against the estimate.
WITH t AS (
    SELECT v.*, e.estimated_hours,
           TRY_CAST(regexp_extract(v.created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) AS c0,
           TRY_CAST(regexp_extract(v.completed_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) AS c1
    FROM ({task_latest_versions}) v
    LEFT JOIN (SELECT DISTINCT id, updated_at, estimated_hours FROM tasks) e ON e.id = v.id AND e.updated_at = v.updated_at
    WHERE v.completed = true AND v.completed_at IS NOT NULL
)
SELECT CAST(id AS BIGINT) AS task_id, TRY_CAST(json_extract_string(project, '$.id') AS BIGINT) AS project_id,
       (epoch_us(c1) - epoch_us(c0)) / 3600000000.0 AS actual_hours, estimated_hours,
       CASE WHEN estimated_hours IS NULL THEN NULL
            ELSE (epoch_us(c1) - epoch_us(c0)) / 3600000000.0 > estimated_hours END AS over_estimate
FROM t
