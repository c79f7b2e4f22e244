-- Per month and feature: paying accounts, adopters, accounts that dropped it, and spend.
WITH u AS (
    SELECT trim(lower(domain)) AS domain, TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id, feature_name,
           date_trunc('month', invoice_date)::DATE AS month, sum(feature_total_price) AS spend
    FROM ({eligible_billing_lines}) e
    WHERE customerinvoicestatus IS DISTINCT FROM 'FINAL BILL'
    GROUP BY ALL
), used AS (
    SELECT * FROM u WHERE domain IS NOT NULL AND customer_id IS NOT NULL AND spend > 0
), events AS (
    SELECT c.month, c.feature_name, 1 AS using_it,
           CASE WHEN p.domain IS NULL THEN 1 ELSE 0 END AS adopted, 0 AS dropped, c.spend
    FROM used c LEFT JOIN used p ON p.domain = c.domain AND p.customer_id = c.customer_id
         AND p.feature_name IS NOT DISTINCT FROM c.feature_name AND p.month = c.month - INTERVAL 1 MONTH
    UNION ALL
    SELECT (p.month + INTERVAL 1 MONTH)::DATE, p.feature_name, 0, 0, 1, NULL
    FROM used p LEFT JOIN used c ON p.domain = c.domain AND p.customer_id = c.customer_id
         AND p.feature_name IS NOT DISTINCT FROM c.feature_name AND c.month = p.month + INTERVAL 1 MONTH
    WHERE c.domain IS NULL
)
SELECT month, feature_name, sum(using_it) AS accounts, sum(adopted) AS adopters, sum(dropped) AS dropped,
       sum(spend) AS spend
FROM events GROUP BY ALL HAVING sum(using_it) > 0
