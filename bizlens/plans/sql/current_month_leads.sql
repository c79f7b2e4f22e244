-- Eligible product_a leads of February 2026 with name, cleaned country and sold flag.
WITH cand AS (
    SELECT DISTINCT leadid, first_name, last_name, date_entered, lead_source, country, assign_to, status,
           leadlifetime, accountid
    FROM leads
    WHERE product = 'product_a' AND date_entered >= TIMESTAMP '2026-02-01 00:00:00'
), elig AS (
    SELECT *, first_name || ' ' || last_name AS full_name
    FROM cand
    WHERE leadid <> 'xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx'
      AND first_name IS NOT NULL AND last_name IS NOT NULL
      AND NOT contains(lower(first_name || ' ' || last_name), 'test')
)
SELECT leadid, full_name, date_entered, lead_source,
       CASE WHEN country IN ('0', '') THEN 'None' ELSE country END AS country,
       assign_to, status, leadlifetime,
       CASE WHEN EXISTS (SELECT 1 FROM customers c WHERE c.accountid = elig.accountid) THEN 'Y' ELSE 'N' END AS sold
FROM elig
