-- Account-month totals without clamping or previous total (the streamed roll-up's final state).
SELECT month, domain, customer_id, invoice_num, customer_name, raw_total, final_bill, if_final_bill
FROM ({monthly_account_totals}) t
