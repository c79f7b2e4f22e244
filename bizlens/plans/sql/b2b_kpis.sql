-- Staging headline figures over distinct leads.
WITH l AS (SELECT DISTINCT leadid, sales_yes_or_no, leadlifetime FROM ({lead_staging}) s)
SELECT count(*) AS total_leads, count(*) FILTER (WHERE sales_yes_or_no = 'Yes') AS converted_leads,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE sales_yes_or_no = 'Yes') / count(*) END AS conversion_pct,
       median(leadlifetime)::DOUBLE AS median_lifetime_days
FROM l
