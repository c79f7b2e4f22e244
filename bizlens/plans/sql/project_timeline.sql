-- Per project: dates, planned duration, task counts and percent done.
WITH c AS ({completion_rates})
SELECT p.id AS project_id, p.start_date, p.end_date, CAST(p.end_date - p.start_date AS INTEGER) AS duration_days,
       coalesce(c.tasks, 0) AS tasks, coalesce(c.done, 0) AS done, c.pct_done
FROM projects p LEFT JOIN c ON c.project_id = p.id
