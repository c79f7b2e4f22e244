-- Per product over distinct staged leads: leads, with a live opportunity, converted, and values.
WITH l AS (
    SELECT DISTINCT leadid, product, sales_yes_or_no, opportunity_sale, opportunity_failed, open_opportunity
    FROM ({lead_staging}) s
)
SELECT product, count(*) AS leads,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM opportunities o WHERE o.leadid = l.leadid AND o.is_deleted = false)) AS with_opportunity,
       count(*) FILTER (WHERE sales_yes_or_no = 'Yes') AS converted,
       sum(opportunity_sale) AS won_value, sum(opportunity_failed) AS failed_value, sum(open_opportunity) AS open_value
FROM l GROUP BY product
