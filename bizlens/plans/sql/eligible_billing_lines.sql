-- Feature lines that count for billing as of 2026-02-26, one row per (line, sales record) pair.
SELECT fl.invoice_id, fl.invoice_date, fl.domain, fl.customer_id, fl.customer_name, fl.feature_name,
       fl.feature_total_price, fl.customerinvoicestatus, inv.invoice_num, sr.createdbydepartment
FROM feature_lines fl
JOIN invoices inv ON inv.invoice_id = fl.invoice_id
LEFT JOIN sales_records sr ON sr.customer_id = inv.customer_id
WHERE fl.customer_type IN ('pbx', 'product_type_b')
  AND fl.is_deleted = false AND inv.is_deleted = false
  AND fl.invoice_date >= DATE '2024-12-01' AND fl.invoice_date >= DATE '2025-02-26'
  AND (inv.invoice_num >= 4 OR sr.createdbydepartment = 'Support')
