-- February 2026 product_a leads excluded from scoring, with the first rule that excluded them.
WITH l AS (
    SELECT DISTINCT leadid, first_name, last_name FROM leads
    WHERE product = 'product_a' AND date_entered >= TIMESTAMP '2026-02-01 00:00:00'
), r AS (
    SELECT *, CASE WHEN leadid = 'xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx' THEN 'sentinel'
                   WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_name'
                   WHEN contains(lower(first_name || ' ' || last_name), 'test') THEN 'test_name' END AS reason
    FROM l
)
SELECT leadid, first_name, last_name, reason FROM r WHERE reason IS NOT NULL
