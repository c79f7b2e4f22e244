-- Won, failed and open value per lead, summed over explicit (opportunity, account) pairs.
WITH l AS (SELECT DISTINCT leadid, product, accountid FROM leads), pairs AS (
    SELECT l.leadid, l.product, o.opportunity_mid_status AS st, o.is_deleted, o.product_type_c,
           o.product_amount * o.product_price AS value, c.estimated_profit
    FROM l LEFT JOIN opportunities o ON o.leadid = l.leadid LEFT JOIN customers c ON c.accountid = l.accountid
)
SELECT leadid, any_value(product) AS product,
       CASE WHEN any_value(product) = 'product_a' THEN round(sum(estimated_profit), 2)
            ELSE round(sum(value) FILTER (WHERE is_deleted = false AND product_type_c = 'features' AND st IN ('SetupEnded', 'Support_Sale')), 2) END::DECIMAL(18, 2) AS opportunity_sale,
       CASE WHEN any_value(product) = 'product_a' THEN NULL
            ELSE sum(value) FILTER (WHERE is_deleted = false AND product_type_c = 'features' AND st = 'Failed') END::DECIMAL(28, 2) AS opportunity_failed,
       CASE WHEN any_value(product) = 'product_a' THEN NULL
            ELSE sum(value) FILTER (WHERE is_deleted = false AND product_type_c = 'features' AND st IS NOT NULL AND st NOT IN ('SetupEnded', 'Support_Sale', 'Failed')) END::DECIMAL(28, 2) AS open_opportunity
FROM pairs GROUP BY leadid
