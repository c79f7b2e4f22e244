-- Per month: active, first-billed and final-billed accounts, churn rate and lost revenue.
WITH r AS (
    SELECT * FROM ({billing_deltas}) d WHERE domain IS NOT NULL AND customer_id IS NOT NULL
), am AS (
    SELECT domain, customer_id, month,
           bool_or(if_final_bill = 'N') AS active, bool_or(if_final_bill = 'Y') AS final,
           max(CASE WHEN if_final_bill = 'Y' THEN final_bill END) AS final_value
    FROM r GROUP BY ALL
), firsts AS (
    SELECT domain, customer_id, min(month) AS first_month FROM r GROUP BY ALL
), m AS (
    SELECT am.month, count(*) FILTER (WHERE active) AS active_accounts,
           count(*) FILTER (WHERE am.month = f.first_month) AS new_accounts,
           count(*) FILTER (WHERE final) AS final_billed_accounts,
           sum(final_value) FILTER (WHERE final) AS lost_revenue
    FROM am JOIN firsts f USING (domain, customer_id) GROUP BY am.month
)
SELECT m.month, m.active_accounts, m.new_accounts, m.final_billed_accounts,
       CASE WHEN p.active_accounts > 0 THEN m.final_billed_accounts::DOUBLE / p.active_accounts END AS churn_rate,
       m.lost_revenue
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
