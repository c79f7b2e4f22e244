-- Campaign cost per lead for the month of entry, one row per lead and matching campaign row.
WITH l AS (SELECT DISTINCT leadid, campaignnum, year(date_entered) AS entry_year, month(date_entered) AS entry_month FROM leads)
SELECT l.leadid, l.campaignnum, l.entry_year, l.entry_month, c.cost_per_lead_usd, c.cost_per_lead_ils
FROM l LEFT JOIN campaigns c ON c.campaignid = l.campaignnum AND c.year = l.entry_year AND c.month = l.entry_month
