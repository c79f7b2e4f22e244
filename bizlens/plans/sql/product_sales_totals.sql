-- Per lead: customer flag, total sales for its product, temporary sales and group labels.
WITH l AS (SELECT DISTINCT leadid, customer_id, product FROM leads), r AS ({customer_sales_rollups})
SELECT l.leadid, l.customer_id, l.product,
       CASE WHEN l.customer_id IS NOT NULL AND l.customer_id <> 0 THEN 'Yes' ELSE 'No' END AS sales_yes_or_no,
       CASE WHEN l.customer_id = 0 THEN 0 WHEN l.product = 'product_a' THEN r.account_count
            WHEN l.product = 'product_b' THEN coalesce(r.cloud_count, 0) WHEN l.product = 'product_c' THEN r.sim_count
            ELSE 1 END AS total_sales,
       coalesce(r.temp_sales, 0) AS local_temp_sales, coalesce(r.cloud_groups, r.account_groups) AS "group",
       r.account_categories AS group_category
FROM l LEFT JOIN r ON r.customer_id = l.customer_id
