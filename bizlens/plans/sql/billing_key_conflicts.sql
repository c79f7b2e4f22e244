-- Cleaned billing keys with more than one customer name or type.
SELECT trim(lower(domain)) AS domain, trim(customer_id) AS customer_id, count(DISTINCT customer_name) AS names,
       count(DISTINCT customer_type) AS types, count(DISTINCT domain) AS raw_domains, count(*) AS lines
FROM feature_lines
WHERE domain IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT customer_type) > 1
