-- Count, share and rank of score rows by lead source, blanks in one bucket.
WITH b AS (
    SELECT CASE WHEN lead_source IS NULL OR regexp_replace(lead_source, '\s', '', 'g') = '' THEN 'Blank'
                ELSE lead_source END AS lead_source
    FROM ({lead_scores}) s
)
SELECT lead_source, count(*) AS leads,
       round(CAST(count(*) AS DECIMAL(38, 10)) * 100 / sum(count(*)) OVER (), 1)::DOUBLE AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, lead_source ASC) AS INTEGER) AS rank
FROM b GROUP BY lead_source
