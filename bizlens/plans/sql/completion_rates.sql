-- Per project over current task versions: tasks, done, open, percent done, mean progress.
SELECT TRY_CAST(json_extract_string(project, '$.id') AS BIGINT) AS project_id, count(*) AS tasks,
       count(*) FILTER (WHERE completed = true) AS done, count(*) FILTER (WHERE completed = false) AS open,
       100.0 * count(*) FILTER (WHERE completed = true) / count(*) AS pct_done, avg(percent_progress) AS mean_progress
FROM ({task_latest_versions}) t GROUP BY 1
