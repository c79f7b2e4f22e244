-- Per source bucket and entry month over live leads: leads, converted and conversion rate.
WITH l AS (
    SELECT DISTINCT leadid, lead_source, date_entered, status FROM leads
    WHERE status IS NOT NULL AND status <> 'Invalid_test'
)
SELECT CASE WHEN lead_source IS NULL OR regexp_replace(lead_source, '\s', '', 'g') = '' THEN 'Blank' ELSE lead_source END AS lead_source,
       date_trunc('month', date_entered)::DATE AS entry_month, count(*) AS leads,
       count(*) FILTER (WHERE status = 'Converted') AS converted,
       100.0 * count(*) FILTER (WHERE status = 'Converted') / count(*) AS conversion_pct
FROM l GROUP BY ALL
