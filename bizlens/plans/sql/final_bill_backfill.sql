-- Account-month rows with final bills valued from the account's recent positive totals.
SELECT month, domain, customer_id, invoice_num, customer_name, total_features, final_bill, if_final_bill, prev_month_total
FROM ({billing_deltas}) d
