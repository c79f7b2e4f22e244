-- Account-month billing rows with backfilled final bills and month-on-month change,
-- over the whole history, as of 2026-02-26.  Month lookups are self-joins.
WITH eligible AS (
    SELECT fl.invoice_date, fl.domain, fl.customer_id, fl.customer_name, fl.feature_total_price,
           fl.customerinvoicestatus, inv.invoice_num
    FROM feature_lines fl
    JOIN invoices inv ON inv.invoice_id = fl.invoice_id
    LEFT JOIN sales_records sr ON sr.customer_id = inv.customer_id
    WHERE fl.customer_type IN ('pbx', 'product_type_b')
      AND fl.is_deleted = false AND inv.is_deleted = false
      AND fl.invoice_date >= DATE '2024-12-01' AND fl.invoice_date >= DATE '2025-02-26'
      AND (inv.invoice_num >= 4 OR sr.createdbydepartment = 'Support')
), totals AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month,
           trim(lower(domain)) AS domain,
           TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id,
           invoice_num, customer_name,
           sum(feature_total_price) AS raw_total,
           coalesce(sum(CASE WHEN customerinvoicestatus = 'FINAL BILL' THEN feature_total_price END), 0)::DECIMAL(18, 2) AS final_bill,
           max(CASE WHEN customerinvoicestatus = 'FINAL BILL' THEN 'Y' ELSE 'N' END) AS if_final_bill
    FROM eligible
    GROUP BY ALL
), clamped AS (
    SELECT *, (CASE WHEN raw_total < 0 THEN 0 ELSE raw_total END)::DECIMAL(18, 2) AS total_features
    FROM totals
), lagged AS (
    SELECT *, lag(total_features) OVER (PARTITION BY domain, customer_id
                                        ORDER BY month, invoice_num NULLS FIRST, customer_name NULLS FIRST) AS prev_month_total
    FROM clamped
), am AS (
    SELECT domain, customer_id, month,
           max(prev_month_total) AS p0,
           max(CASE WHEN if_final_bill = 'N' THEN prev_month_total END) AS n_prev,
           bool_or(if_final_bill = 'Y') AS has_final
    FROM lagged WHERE domain IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
), valued AS (
    SELECT a.domain, a.customer_id, a.month,
           CASE WHEN a.p0 > 0 THEN a.p0
                WHEN a.p0 IS NOT NULL AND b1.n_prev > 0 THEN b1.n_prev
                WHEN a.p0 IS NOT NULL AND b2.n_prev > 0 THEN b2.n_prev
           END AS new_final
    FROM am a
    LEFT JOIN am b1 ON b1.domain = a.domain AND b1.customer_id = a.customer_id AND b1.month = a.month - INTERVAL 1 MONTH
    LEFT JOIN am b2 ON b2.domain = a.domain AND b2.customer_id = a.customer_id AND b2.month = a.month - INTERVAL 2 MONTH
    WHERE a.has_final
), backfilled AS (
    SELECT l.month, l.domain, l.customer_id, l.invoice_num, l.customer_name, l.total_features,
           coalesce(v.new_final, l.final_bill)::DECIMAL(18, 2) AS final_bill, l.if_final_bill, l.prev_month_total
    FROM lagged l
    LEFT JOIN valued v ON v.domain = l.domain AND v.customer_id = l.customer_id AND v.month = l.month
)
SELECT *,
       (CASE WHEN if_final_bill = 'Y' THEN NULL
             WHEN total_features > prev_month_total AND prev_month_total = 0 THEN 0
             WHEN total_features = 0 AND prev_month_total > 0 THEN 0
             ELSE total_features - prev_month_total END)::DECIMAL(18, 2) AS diff_features
FROM backfilled
