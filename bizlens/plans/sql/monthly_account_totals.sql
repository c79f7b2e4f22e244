-- Eligible lines rolled up per cleaned account, invoice number and month, with the previous row's total.
WITH totals AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month, trim(lower(domain)) AS domain,
           TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id, invoice_num, customer_name,
           sum(feature_total_price) AS raw_total,
           coalesce(sum(CASE WHEN customerinvoicestatus = 'FINAL BILL' THEN feature_total_price END), 0)::DECIMAL(18, 2) AS final_bill,
           max(CASE WHEN customerinvoicestatus = 'FINAL BILL' THEN 'Y' ELSE 'N' END) AS if_final_bill
    FROM ({eligible_billing_lines}) e
    GROUP BY ALL
)
SELECT month, domain, customer_id, invoice_num, customer_name, raw_total,
       (CASE WHEN raw_total < 0 THEN 0 ELSE raw_total END)::DECIMAL(18, 2) AS total_features, final_bill, if_final_bill,
       lag((CASE WHEN raw_total < 0 THEN 0 ELSE raw_total END)::DECIMAL(18, 2)) OVER (
           PARTITION BY domain, customer_id ORDER BY month, invoice_num NULLS FIRST, customer_name NULLS FIRST) AS prev_month_total
FROM totals
