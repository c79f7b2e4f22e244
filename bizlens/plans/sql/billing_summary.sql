-- Monthly billing summary over the seven stored months of the run as of 2026-02-26.
WITH rows AS (
    SELECT * FROM ({billing_deltas}) d WHERE month >= DATE '2025-07-26'
)
SELECT month AS invoice_date,
       sum(CASE WHEN if_final_bill = 'Y' THEN 0 ELSE total_features END) AS total_features,
       sum(CASE WHEN if_final_bill = 'Y' THEN final_bill ELSE 0 END) AS final_bill,
       sum(diff_features) AS total_features_difference,
       sum(diff_features) - sum(CASE WHEN if_final_bill = 'Y' THEN final_bill ELSE 0 END) AS feature_diff_minus_final_bill,
       sum(CASE WHEN diff_features < 0 THEN diff_features END) AS total_decreasing_features
FROM rows
GROUP BY month
ORDER BY month
