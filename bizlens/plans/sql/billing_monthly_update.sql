-- The seven stored months of the run as of 2026-02-26.
SELECT month AS invoice_date, domain, customer_id, customer_name, invoice_num,
       total_features AS current_month_total_features, final_bill, if_final_bill, prev_month_total, diff_features
FROM ({billing_deltas}) d
WHERE month >= DATE '2025-07-26'
