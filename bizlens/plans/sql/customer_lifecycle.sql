-- One row per customer: first lead, contacts, accounts, sales, bills and whether it left.
WITH ids AS (
    SELECT customer_id FROM leads UNION SELECT customer_id FROM customers
    UNION SELECT customer_id FROM product_sales UNION SELECT customer_id FROM invoices
), log AS (
    SELECT row_number() OVER () AS n, date, list_transform(string_split(customer_ids, ','), lambda x: trim(x)) AS members FROM interactions
), named AS (
    SELECT DISTINCT l.customer_id, m.n, m.date
    FROM (SELECT n, date, unnest(members) AS leadid FROM log) m JOIN leads l USING (leadid)
), contacts AS (
    SELECT customer_id, count(*) AS contacts, max(date) AS last_contact_at FROM named GROUP BY customer_id
), first AS (
    SELECT customer_id, date_entered, lead_source FROM leads WHERE leadid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date_entered NULLS LAST, leadid, lead_source NULLS FIRST) = 1
), billed AS (
    SELECT owner AS customer_id, min(invoice_date) AS first_on, max(invoice_date) AS last_on, sum(feature_total_price) AS total,
           coalesce(bool_or(customerinvoicestatus = 'FINAL BILL'), false) AS ended
    FROM ({customer_bills}) b GROUP BY owner
)
SELECT i.customer_id,
       (SELECT count(DISTINCT leadid) FROM leads l WHERE l.customer_id = i.customer_id) AS leads,
       f.date_entered AS first_lead_at, f.lead_source AS first_lead_source, coalesce(c.contacts, 0) AS contacts, c.last_contact_at,
       (SELECT count(DISTINCT accountid) FROM customers a WHERE a.customer_id = i.customer_id) AS accounts,
       (SELECT count(*) FROM product_sales s
        WHERE s.customer_id = i.customer_id AND (product_line IS DISTINCT FROM 'cloud' OR saley_n = 'Yes')) AS sales,
       b.first_on AS first_billed_on, b.last_on AS last_billed_on, b.total AS billed_total, coalesce(b.ended, false) AS has_final_bill
FROM ids i LEFT JOIN first f USING (customer_id) LEFT JOIN contacts c USING (customer_id) LEFT JOIN billed b USING (customer_id)
WHERE i.customer_id <> 0
