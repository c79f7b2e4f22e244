-- Reported amounts against the same items counted once.
WITH lines AS (
    SELECT row_number() OVER () AS n, * FROM feature_lines
    WHERE customer_type IN ('pbx', 'product_type_b') AND is_deleted = false
      AND invoice_date >= greatest(DATE '2024-12-01', DATE '2026-02-26' - INTERVAL 12 MONTH)
), kept AS (
    SELECT l.n, any_value(l.invoice_date) AS day, any_value(coalesce(l.feature_total_price, 0)) AS once, count(*) AS times
    FROM lines l JOIN invoices i ON i.invoice_id = l.invoice_id AND i.is_deleted = false
    LEFT JOIN sales_records s ON s.customer_id = i.customer_id
    WHERE i.invoice_num >= 4 OR s.createdbydepartment = 'Support' GROUP BY l.n
), won AS (
    SELECT l.leadid, l.date_entered::DATE AS day, coalesce(b.opportunity_sale, 0) AS reported,
           coalesce(CASE WHEN l.product = 'product_a'
                         THEN (SELECT max(estimated_profit) FROM customers c WHERE c.accountid = l.accountid)
                         ELSE (SELECT sum(product_amount * product_price) FROM opportunities o
                               WHERE o.leadid = l.leadid AND o.is_deleted = false AND o.product_type_c = 'features'
                                 AND o.opportunity_mid_status IN ('SetupEnded', 'Support_Sale')) END, 0) AS once
    FROM (SELECT DISTINCT leadid, product, accountid, date_entered FROM leads) l
    LEFT JOIN ({opportunity_buckets}) b ON b.leadid = l.leadid
), items AS (
    SELECT 'billing' AS report, day, once * times AS reported, once FROM kept
    UNION ALL SELECT 'won_value', day, reported, once FROM won
)
SELECT report, date_trunc('month', day)::DATE AS month, count(*) AS items, count(*) FILTER (WHERE reported <> once) AS affected_items,
       sum(reported) AS reported, sum(once) AS counted_once, sum(reported) - sum(once) AS overcount
FROM items GROUP BY ALL
