-- The monthly billing summary by calendar quarter with change on the previous quarter.
WITH q AS (
    SELECT date_trunc('quarter', invoice_date)::DATE AS quarter, count(*) AS months,
           sum(total_features) AS total_features, sum(final_bill) AS final_bill,
           sum(total_features_difference) AS total_features_difference
    FROM ({billing_summary}) s GROUP BY 1
)
SELECT quarter, months, total_features, final_bill, total_features_difference,
       total_features - lag(total_features) OVER (ORDER BY quarter) AS change_vs_previous
FROM q
