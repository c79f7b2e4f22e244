-- Per assigned agent: leads, median first response, SLA-breach leads and mean score.
SELECT assign_to, count(DISTINCT leadid) AS leads, median(first_response_hours)::DOUBLE AS median_first_response_hours,
       count(DISTINCT leadid) FILTER (WHERE sla_breach = 'Y') AS sla_breach_leads, avg(lead_total_score) AS avg_score
FROM ({lead_scores}) s GROUP BY assign_to
