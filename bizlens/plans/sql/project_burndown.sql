-- Tasks created, completed and open per project and week.
WITH dated AS (
    SELECT TRY_CAST(json_extract_string(CASE WHEN json_valid(project) THEN project END, '$.id') AS BIGINT) AS project_id, completed,
           date_trunc('week', TRY_CAST(created_at[:19] AS TIMESTAMP))::DATE AS created,
           date_trunc('week', TRY_CAST(coalesce(completed_at, updated_at)[:19] AS TIMESTAMP))::DATE AS finished
    FROM ({task_latest_versions}) v
), tasks AS (
    SELECT project_id, created, CASE WHEN completed THEN greatest(created, finished) END AS finished FROM dated WHERE created IS NOT NULL
), weeks AS (
    SELECT project_id, unnest(range(min(created), (SELECT greatest(max(created), max(finished)) FROM tasks) + INTERVAL 1 DAY, INTERVAL 7 DAYS))::DATE AS week
    FROM tasks GROUP BY project_id
)
SELECT w.project_id, w.week, count(*) FILTER (WHERE t.created = w.week) AS created_tasks,
       count(*) FILTER (WHERE t.finished = w.week) AS completed_tasks,
       count(*) FILTER (WHERE t.created <= w.week AND (t.finished IS NULL OR t.finished > w.week)) AS open_tasks
FROM weeks w JOIN tasks t ON t.project_id IS NOT DISTINCT FROM w.project_id
GROUP BY w.project_id, w.week
