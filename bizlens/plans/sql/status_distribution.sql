-- Count and share of score rows by status, one decimal, halves away from zero.
SELECT status, count(*) AS leads,
       round(CAST(count(*) AS DECIMAL(38, 10)) * 100 / sum(count(*)) OVER (), 1)::DOUBLE AS pct
FROM ({lead_scores}) s GROUP BY status
