-- Per campaign and entry month: staged leads, cost, won value and return on cost.
WITH g AS (
    SELECT campaignnum, date_trunc('month', date_entered)::DATE AS entry_month, count(DISTINCT leadid) AS leads,
           sum(cost_per_lead_usd) AS cost_usd, sum(opportunity_sale) AS won_usd
    FROM ({lead_staging}) s WHERE campaignnum IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN cost_usd IS NULL OR cost_usd = 0 THEN NULL
               ELSE (coalesce(won_usd, 0) - cost_usd)::DOUBLE / cost_usd::DOUBLE END AS roi
FROM g
