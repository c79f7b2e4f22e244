-- Campaign months: cost in shekels against later bills of the customers they brought.
WITH live AS (
    SELECT DISTINCT leadid, customer_id, campaignnum, date_entered FROM leads WHERE status <> 'Invalid_test'
), first AS (
    SELECT customer_id, leadid, date_entered FROM live WHERE customer_id <> 0 AND leadid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date_entered NULLS LAST, leadid) = 1
), credited AS (
    SELECT f.leadid, sum(coalesce(b.feature_total_price, 0)) AS billed
    FROM ({customer_bills}) b JOIN first f ON f.customer_id = b.owner AND b.invoice_date >= f.date_entered::DATE GROUP BY f.leadid
), months AS (
    SELECT campaignnum, date_trunc('month', date_entered)::DATE AS entry_month, count(*) AS leads, count(billed) AS paying_leads,
           coalesce(sum(billed), 0) AS billed_ils
    FROM live LEFT JOIN credited USING (leadid) GROUP BY ALL
), costs AS (
    SELECT campaignid, make_date(year, month, 1) AS entry_month, max(cost_per_lead_ils) AS cost FROM campaigns GROUP BY ALL
)
SELECT m.campaignnum, m.entry_month, leads, paying_leads, billed_ils, leads * cost AS cost_ils,
       (billed_ils - leads * cost)::DOUBLE / nullif(leads * cost, 0)::DOUBLE AS return_on_cost
FROM months m LEFT JOIN costs c ON c.campaignid = m.campaignnum AND c.entry_month = m.entry_month
