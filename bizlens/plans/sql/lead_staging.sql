-- Staging rows as of 2026-02-26, summing opportunity value over explicit (opportunity, account) pairs.
WITH dl AS (
    SELECT DISTINCT * FROM leads
), recent AS (
    SELECT * FROM dl WHERE date_entered >= TIMESTAMP '2025-08-01 00:00:00' AND status IS NOT NULL AND status <> 'Invalid_test'
), pairs AS (
    SELECT r.leadid, r.product, o.opportunity_mid_status AS st, o.is_deleted, o.product_type_c,
           o.product_amount * o.product_price AS value, c.estimated_profit
    FROM recent r
    LEFT JOIN opportunities o ON o.leadid = r.leadid
    LEFT JOIN customers c ON c.accountid = r.accountid
), buckets AS (
    SELECT leadid,
           CASE WHEN any_value(product) = 'product_a' THEN round(sum(estimated_profit), 2)
                ELSE round(sum(value) FILTER (WHERE is_deleted = false AND product_type_c = 'features' AND st IN ('SetupEnded', 'Support_Sale')), 2) END::DECIMAL(18, 2) AS opportunity_sale,
           CASE WHEN any_value(product) = 'product_a' THEN NULL
                ELSE sum(value) FILTER (WHERE is_deleted = false AND product_type_c = 'features' AND st = 'Failed') END::DECIMAL(28, 2) AS opportunity_failed,
           CASE WHEN any_value(product) = 'product_a' THEN NULL
                ELSE sum(value) FILTER (WHERE is_deleted = false AND product_type_c = 'features' AND st IS NOT NULL AND st NOT IN ('SetupEnded', 'Support_Sale', 'Failed')) END::DECIMAL(28, 2) AS open_opportunity
    FROM pairs GROUP BY leadid
), rollups AS (
    {customer_sales_rollups}
), costs AS (
    SELECT DISTINCT r.leadid, c.cost_per_lead_usd, c.cost_per_lead_ils
    FROM recent r LEFT JOIN campaigns c
      ON c.campaignid = r.campaignnum AND c.year = year(r.date_entered) AND c.month = month(r.date_entered)
)
SELECT r.leadid, r.product, r.activity, r.accountid, r.customer_id, r.created_by, r.assign_to, r.company_name,
       r.first_name, r.last_name, r.phone_mobile, r.emails, r.date_entered, r.status, r.leadlifetime,
       r.date_converted, r.description, r.lead_source, r.campaign, r.campaignnum,
       CASE WHEN r.media IS NULL OR r.media = '' THEN 'NoMedia' ELSE r.media END AS media,
       r.date_modified, r.status_changed, r.do_not_call, r.statustype, r.campaign_date_entered,
       r.marketing_campaign, r.country, k.cost_per_lead_usd, k.cost_per_lead_ils,
       b.opportunity_sale, b.opportunity_failed, b.open_opportunity,
       CASE WHEN r.customer_id IS NOT NULL AND r.customer_id <> 0 THEN 'Yes' ELSE 'No' END AS sales_yes_or_no,
       CASE WHEN r.customer_id = 0 THEN 0
            WHEN r.product = 'product_a' THEN ru.account_count
            WHEN r.product = 'product_b' THEN coalesce(ru.cloud_count, 0)
            WHEN r.product = 'product_c' THEN ru.sim_count
            ELSE 1 END AS total_sales,
       coalesce(ru.temp_sales, 0) AS local_temp_sales,
       coalesce(ru.cloud_groups, ru.account_groups) AS "group",
       ru.account_categories AS group_category
FROM recent r
JOIN costs k ON k.leadid = r.leadid
JOIN buckets b ON b.leadid = r.leadid
LEFT JOIN rollups ru ON ru.customer_id = r.customer_id
