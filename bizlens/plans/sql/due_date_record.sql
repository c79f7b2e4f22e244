-- Per project: tasks finished in time, finished late, overdue and ahead as of 2026-02-26, by the due date that held.
WITH current_tasks AS (
    SELECT CAST(id AS BIGINT) AS id, TRY_CAST(json_extract_string(CASE WHEN json_valid(project) THEN project END, '$.id') AS BIGINT) AS project_id,
           coalesce(completed, false) AS done, CASE WHEN completed THEN TRY_CAST(coalesce(completed_at, updated_at)[:19] AS TIMESTAMP) END AS finish
    FROM ({task_latest_versions}) v
), dated AS (
    SELECT t.*, (SELECT arg_max_null(d.due_date, d.set_at) FROM task_due_dates d
                 WHERE d.task_id = t.id AND (NOT t.done OR d.set_at <= t.finish)) AS due
    FROM current_tasks t
), judged AS (SELECT *, coalesce(finish::DATE, DATE '2026-02-26') - due AS days FROM dated)
SELECT project_id, count(*) AS tasks, count(due) AS with_due_date,
       count(*) FILTER (WHERE done AND days <= 0) AS done_in_time, count(*) FILTER (WHERE done AND days > 0) AS done_late,
       count(*) FILTER (WHERE NOT done AND days > 0) AS overdue, count(*) FILTER (WHERE NOT done AND days <= 0) AS ahead,
       avg(days) FILTER (WHERE days > 0) AS mean_days_late
FROM judged GROUP BY project_id
