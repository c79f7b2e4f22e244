-- Source rows whose link to another table is unset, finds nothing, one row or several rows, and the size of the join.
WITH found AS (
    SELECT 'opportunities.leadid' AS link, k.key, (SELECT count(*) FROM leads t WHERE CAST(t.leadid AS VARCHAR) = k.key) AS hits
    FROM (SELECT CAST(s.leadid AS VARCHAR) AS key FROM opportunities s) k
    UNION ALL
    SELECT 'leads.accountid' AS link, k.key, (SELECT count(*) FROM customers t WHERE CAST(t.accountid AS VARCHAR) = k.key) AS hits
    FROM (SELECT CAST(s.accountid AS VARCHAR) AS key FROM leads s) k
    UNION ALL
    SELECT 'leads.campaignnum' AS link, k.key, (SELECT count(*) FROM campaigns t WHERE CAST(t.campaignid || '/' || t.year || '/' || t.month AS VARCHAR) = k.key) AS hits
    FROM (SELECT CAST(s.campaignnum || '/' || year(s.date_entered) || '/' || month(s.date_entered) AS VARCHAR) AS key FROM leads s) k
    UNION ALL
    SELECT 'feature_lines.invoice_id' AS link, k.key, (SELECT count(*) FROM invoices t WHERE CAST(t.invoice_id AS VARCHAR) = k.key) AS hits
    FROM (SELECT CAST(s.invoice_id AS VARCHAR) AS key FROM feature_lines s) k
    UNION ALL
    SELECT 'invoices.customer_id' AS link, k.key, (SELECT count(*) FROM sales_records t WHERE CAST(t.customer_id AS VARCHAR) = k.key) AS hits
    FROM (SELECT CAST(s.customer_id AS VARCHAR) AS key FROM invoices s) k
    UNION ALL
    SELECT 'tasks.project' AS link, k.key, (SELECT count(*) FROM projects t WHERE CAST(t.id AS VARCHAR) = k.key) AS hits
    FROM (SELECT CAST(TRY_CAST(json_extract_string(CASE WHEN json_valid(s.project) THEN s.project END, '$.id') AS BIGINT) AS VARCHAR) AS key FROM tasks s) k
    UNION ALL
    SELECT 'tasks.parent_id' AS link, k.key, (SELECT count(*) FROM tasks t WHERE CAST(t.id AS VARCHAR) = k.key) AS hits
    FROM (SELECT CAST(s.parent_id AS VARCHAR) AS key FROM tasks s) k
    UNION ALL
    SELECT 'tasks.completed_by' AS link, k.key, (SELECT count(*) FROM people t WHERE CAST(t.id AS VARCHAR) = k.key) AS hits
    FROM (SELECT CAST(s.completed_by AS VARCHAR) AS key FROM tasks s) k
)
SELECT link, count(*) AS source_rows, count(*) FILTER (WHERE coalesce(key, '') = '') AS unset, count(*) FILTER (WHERE key <> '' AND hits = 0) AS unmatched,
       count(*) FILTER (WHERE key <> '' AND hits = 1) AS matched_once, count(*) FILTER (WHERE key <> '' AND hits > 1) AS matched_several,
       sum(greatest(coalesce(hits, 0), 1))::BIGINT AS joined_rows
FROM found GROUP BY link
