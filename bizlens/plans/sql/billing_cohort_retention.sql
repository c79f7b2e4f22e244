-- Accounts and revenue that remain each month after the month of first billing.
WITH paid AS (
    SELECT trim(lower(domain)) AS domain, TRY_CAST(trim(customer_id) AS BIGINT) AS account,
           date_trunc('month', invoice_date)::DATE AS month, sum(feature_total_price) AS revenue
    FROM ({customer_bills}) b
    WHERE customer_type IN ('pbx', 'product_type_b') AND customerinvoicestatus IS DISTINCT FROM 'FINAL BILL'
      AND domain IS NOT NULL AND TRY_CAST(trim(customer_id) AS BIGINT) IS NOT NULL
    GROUP BY 1, 2, 3 HAVING sum(feature_total_price) > 0
), cohorts AS (
    SELECT *, min(month) OVER (PARTITION BY domain, account) AS cohort_month FROM paid
), months AS (SELECT unnest(range(min(month), max(month) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month FROM paid),
start AS (SELECT cohort_month, count(*) AS accounts, sum(revenue) AS revenue FROM cohorts WHERE month = cohort_month GROUP BY ALL)
SELECT s.cohort_month, date_diff('month', s.cohort_month, m.month) AS months_since, s.accounts AS cohort_accounts,
       count(c.account) AS active_accounts, coalesce(sum(c.revenue), 0) AS revenue,
       100.0::DOUBLE * count(c.account) / s.accounts AS account_retention_pct,
       100.0::DOUBLE * coalesce(sum(c.revenue), 0)::DOUBLE / s.revenue::DOUBLE AS revenue_retention_pct
FROM start s JOIN months m ON m.month >= s.cohort_month
LEFT JOIN cohorts c ON c.cohort_month = s.cohort_month AND c.month = m.month
GROUP BY s.cohort_month, m.month, s.accounts, s.revenue
