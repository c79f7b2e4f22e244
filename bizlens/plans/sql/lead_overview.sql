-- Headline numbers over the lead-score rows.
SELECT count(*) AS total_leads, count(*) FILTER (WHERE sold = 'Y') AS sold_leads,
       count(*) FILTER (WHERE sold <> 'Y') AS not_sold_leads,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE sold = 'Y') / count(*) END AS sold_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE sold <> 'Y') / count(*) END AS not_sold_pct,
       count(*) FILTER (WHERE is_returning = 'Y') AS returning_leads, avg(lead_total_score) AS avg_score
FROM ({lead_scores}) s
