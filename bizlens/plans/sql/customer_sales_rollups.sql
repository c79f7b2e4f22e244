-- Per customer id: cloud sales, customer-account figures (id 0 skipped) and SIM sales.
WITH ids AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM product_sales
), cloud AS (
    SELECT customer_id, count(*) AS cloud_count, string_agg(DISTINCT "group", ',' ORDER BY "group") AS cloud_groups
    FROM product_sales WHERE product_line = 'cloud' AND saley_n = 'Yes' GROUP BY customer_id
), acct AS (
    SELECT customer_id, count(*) FILTER (WHERE temporary = 0) AS account_count,
           sum(temporary) FILTER (WHERE temporary = 1) AS temp_sales,
           string_agg(DISTINCT "group", ',' ORDER BY "group") AS account_groups,
           string_agg(DISTINCT groupcategory, ',' ORDER BY groupcategory) AS account_categories
    FROM customers WHERE customer_id <> 0 GROUP BY customer_id
), sim AS (
    SELECT customer_id, count(*) AS sim_count FROM product_sales WHERE product_line = 'sim' GROUP BY customer_id
)
SELECT i.customer_id, c.cloud_count, c.cloud_groups, a.account_count, a.temp_sales, a.account_groups,
       a.account_categories, s.sim_count
FROM ids i LEFT JOIN cloud c USING (customer_id) LEFT JOIN acct a USING (customer_id) LEFT JOIN sim s USING (customer_id)
