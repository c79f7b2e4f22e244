-- How each month's billed revenue came out of the month before: every account in every month, compared with the month before.
WITH paid AS (
    SELECT trim(lower(domain)) AS domain, TRY_CAST(trim(customer_id) AS BIGINT) AS account,
           date_trunc('month', invoice_date)::DATE AS month, sum(feature_total_price) AS revenue
    FROM ({customer_bills}) b
    WHERE customer_type IN ('pbx', 'product_type_b') AND customerinvoicestatus IS DISTINCT FROM 'FINAL BILL'
      AND domain IS NOT NULL AND TRY_CAST(trim(customer_id) AS BIGINT) IS NOT NULL
    GROUP BY 1, 2, 3 HAVING sum(feature_total_price) > 0
), months AS (SELECT unnest(range(min(month), max(month) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month FROM paid),
accounts AS (SELECT domain, account, min(month) AS first FROM paid GROUP BY ALL),
grid AS (
    SELECT m.month, a.first, coalesce(now.revenue, 0) AS now, coalesce(old.revenue, 0) AS old
    FROM months m CROSS JOIN accounts a
    LEFT JOIN paid now ON now.domain = a.domain AND now.account = a.account AND now.month = m.month
    LEFT JOIN paid old ON old.domain = a.domain AND old.account = a.account AND old.month = m.month - INTERVAL 1 MONTH
), sums AS (
    SELECT month, sum(old) AS opening, sum(CASE WHEN month = first THEN now ELSE 0 END) AS new_revenue,
           sum(CASE WHEN month > first AND old = 0 THEN now ELSE 0 END) AS returned,
           sum(CASE WHEN old > 0 AND now > old THEN now - old ELSE 0 END) AS expansion,
           sum(CASE WHEN now > 0 AND now < old THEN old - now ELSE 0 END) AS contraction,
           sum(CASE WHEN now = 0 THEN old ELSE 0 END) AS lost, sum(now) AS closing
    FROM grid GROUP BY month
)
SELECT *, CASE WHEN opening <> 0 THEN 100.0::DOUBLE * (opening + expansion - contraction - lost)::DOUBLE / opening::DOUBLE END AS net_retention_pct
FROM sums
