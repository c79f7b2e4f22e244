-- Live feature lines with the customer of their live invoice.
SELECT f.*, i.owner
FROM feature_lines f
JOIN (SELECT invoice_id, min(customer_id) AS owner FROM invoices WHERE is_deleted = false GROUP BY invoice_id) i USING (invoice_id)
WHERE f.is_deleted = false
