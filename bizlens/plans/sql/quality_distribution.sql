-- Count and share of score rows by tier, with the Critical-or-Problematic share.
SELECT lead_quality, count(*) AS leads,
       round(CAST(count(*) AS DECIMAL(38, 10)) * 100 / sum(count(*)) OVER (), 1)::DOUBLE AS pct,
       round(CAST(sum(count(*)) FILTER (WHERE lead_quality IN ('Critical', 'Problematic')) OVER () AS DECIMAL(38, 10)) * 100
             / sum(count(*)) OVER (), 1)::DOUBLE AS at_risk_pct
FROM ({lead_scores}) s GROUP BY lead_quality
