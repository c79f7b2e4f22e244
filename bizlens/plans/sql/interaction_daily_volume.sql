-- Interactions per day, channel and product tag with answered share and total duration.
SELECT CAST(date AS DATE) AS day, interaction, products, count(*) AS interactions,
       count(*) FILTER (WHERE status = 'answered') AS answered,
       100.0 * count(*) FILTER (WHERE status = 'answered') / count(*) AS answered_pct,
       sum(duration) AS total_duration
FROM interactions GROUP BY ALL
