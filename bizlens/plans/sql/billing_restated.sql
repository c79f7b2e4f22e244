-- The monthly billing summary as reported, and with one sales record for each customer.
WITH reported AS (SELECT * FROM ({billing_summary}) s), restated AS (
    WITH sales_records AS (
        SELECT customer_id, CASE WHEN bool_or(createdbydepartment = 'Support') THEN 'Support' END AS createdbydepartment
        FROM main.sales_records GROUP BY customer_id
    )
    SELECT * FROM ({billing_summary}) s
)
SELECT invoice_date, f.figure, f.reported, f.restated, f.reported - f.restated AS difference
FROM reported a LEFT JOIN restated b USING (invoice_date), LATERAL (VALUES
    ('total_features', a.total_features, b.total_features),
    ('final_bill', a.final_bill, b.final_bill),
    ('total_features_difference', a.total_features_difference, b.total_features_difference),
    ('feature_diff_minus_final_bill', a.feature_diff_minus_final_bill, b.feature_diff_minus_final_bill),
    ('total_decreasing_features', a.total_decreasing_features, b.total_decreasing_features)) f (figure, reported, restated)
