-- Count and share of score rows by entry channel.
SELECT entry_channel, count(*) AS leads,
       round(CAST(count(*) AS DECIMAL(38, 10)) * 100 / sum(count(*)) OVER (), 1)::DOUBLE AS pct
FROM ({lead_scores}) s GROUP BY entry_channel
