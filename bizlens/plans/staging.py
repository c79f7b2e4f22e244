"""Lead staging: what did each recent lead cost, and what was won, lost or left open?

The daily job reloads the staging table with the leads of the current month and
the six before, each enriched with

* the campaign's cost per lead for the month of entry (``campaign_costs``),
* won, failed and open opportunity value (``opportunity_values``),
* customer status, total sales for its product, temporary sales and group
  labels (``customer_rollups`` and ``product_sales_figures``).

The source computes the sums over every (opportunity, customer account) pair
of a lead.  Here each side is aggregated per key first and the pair count is
applied as a multiplier, which gives the same sums without materialising the
pairs: the join inputs are one row per lead and one row per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import add_months, as_date, month_start, quarter_start
from bizlens.functions.text import blank_bucket
from bizlens.sources.sinks import dataset_namespace, overwrite_partitions, replace_table, table_location
from bizlens.sources.tables import Tables

LEAD_COLUMNS = [
    "leadid", "product", "activity", "accountid", "customer_id", "created_by", "assign_to", "company_name",
    "first_name", "last_name", "phone_mobile", "emails", "date_entered", "status", "leadlifetime",
    "date_converted", "description", "lead_source", "campaign", "campaignnum", "media", "date_modified",
    "status_changed", "do_not_call", "statustype", "campaign_date_entered", "marketing_campaign", "country",
]
FOUND_COLUMNS = [
    "cost_per_lead_usd", "cost_per_lead_ils", "opportunity_sale", "opportunity_failed", "open_opportunity",
    "sales_yes_or_no", "total_sales", "local_temp_sales", "group", "group_category",
]
STAGING_MONTHS_BACK = 6
EXCLUDED_STATUS = "Invalid_test"
WON_STATUSES = ("SetupEnded", "Support_Sale")
FAILED_STATUS = "Failed"
LIVE_PRODUCT_TYPE = "features"
PROFIT_PRODUCT = "product_a"


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per lead.  Rows sharing a lead id are exact copies, so the id alone decides."""
    return leads.dropDuplicates(["leadid"])


def add_campaign_costs(rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``rows`` with the cost (USD, ILS) of their campaign in the month of entry; NULL when it has none."""
    costs = campaigns.select(
        F.col("campaignid").alias("campaignnum"), F.col("year").alias("entry_year"),
        F.col("month").alias("entry_month"), "cost_per_lead_usd", "cost_per_lead_ils",
    )
    entered = {"entry_year": F.year("date_entered"), "entry_month": F.month("date_entered")}
    return rows.withColumns(entered).join(costs, ["campaignnum", "entry_year", "entry_month"], "left")


def campaign_costs(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Cost per lead (USD, ILS) of the lead's campaign in its month of entry; NULL costs when none."""
    keyed = leads.select("leadid", "campaignnum", month_start("date_entered").alias("date_entered")).distinct()
    return add_campaign_costs(keyed, campaigns).select(
        "leadid", "campaignnum", "entry_year", "entry_month", "cost_per_lead_usd", "cost_per_lead_ils"
    )


def add_opportunity_values(rows: DataFrame, opportunities: DataFrame, customers: DataFrame,
                           dedupe: bool = False) -> DataFrame:
    """``rows`` with won, failed and open value; estimated profit stands in as won value for product_a.

    Equal to summing over every (opportunity row, matching customer row) pair of
    the lead, with one empty row standing in for a missing side.  With ``dedupe``
    each opportunity counts once, and so does the largest profit of an account.
    """
    value = F.col("product_amount") * F.col("product_price")
    live = (F.col("is_deleted") == F.lit(False)) & (F.col("product_type_c") == LIVE_PRODUCT_TYPE)
    status = F.col("opportunity_mid_status")
    opp = opportunities.groupBy("leadid").agg(
        F.count(F.lit(1)).alias("opp_rows"),
        F.sum(F.when(live & status.isin(*WON_STATUSES), value)).alias("won"),
        F.sum(F.when(live & (status == FAILED_STATUS), value)).alias("failed"),
        F.sum(F.when(live & status.isNotNull() & ~status.isin(*WON_STATUSES, FAILED_STATUS), value)).alias("open"),
    )
    acct = customers.groupBy(F.col("accountid").alias("acct_key")).agg(
        F.count(F.lit(1)).alias("acct_rows"),
        (F.max("estimated_profit") if dedupe else F.sum("estimated_profit")).alias("profit"),
    )
    joined = rows.join(opp, "leadid", "left").join(acct, F.col("accountid") == F.col("acct_key"), "left")
    once = F.lit(1)
    opp_mult = once if dedupe else F.greatest(F.coalesce("opp_rows", F.lit(0)), once)
    acct_mult = once if dedupe else F.greatest(F.coalesce("acct_rows", F.lit(0)), once)
    is_profit = F.col("product") == PROFIT_PRODUCT
    return joined.select(
        *rows.columns,
        F.when(is_profit, F.round(F.col("profit") * opp_mult, 2))
        .otherwise(F.round(F.col("won") * acct_mult, 2)).cast("decimal(18,2)").alias("opportunity_sale"),
        F.when(is_profit, F.lit(None)).otherwise(F.col("failed") * acct_mult).cast("decimal(28,2)")
        .alias("opportunity_failed"),
        F.when(is_profit, F.lit(None)).otherwise(F.col("open") * acct_mult).cast("decimal(28,2)")
        .alias("open_opportunity"),
    )


def opportunity_values(leads: DataFrame, opportunities: DataFrame, customers: DataFrame,
                       dedupe: bool = False) -> DataFrame:
    """Won, failed and open value per lead, by the rules of ``add_opportunity_values``."""
    keyed = leads.select("leadid", "product", "accountid").distinct()
    return add_opportunity_values(keyed, opportunities, customers, dedupe).drop("accountid")


def _sorted_labels(values: Column) -> Column:
    """Distinct non-NULL labels, sorted, joined with ','; NULL when there are none."""
    labels = F.array_sort(F.collect_set(values))
    return F.when(F.size(labels) > 0, F.array_join(labels, ","))


def customer_rollups(customers: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Per customer id: cloud sales, customer-account figures and SIM sales, in one aggregation.

    Both sources are unioned and grouped once by customer id; a figure whose
    source has no row for the customer stays NULL.
    """
    accounts = customers.select(
        "customer_id", F.lit("account").alias("src"), "group", "groupcategory", "temporary",
        F.lit(None).cast("string").alias("product_line"), F.lit(None).cast("string").alias("saley_n"),
    )
    sales = product_sales.select(
        "customer_id", F.lit("sale").alias("src"), "group", F.lit(None).cast("string").alias("groupcategory"),
        F.lit(None).cast("int").alias("temporary"), "product_line", "saley_n",
    )
    rows = accounts.unionByName(sales)
    cloud = (F.col("src") == "sale") & (F.col("product_line") == "cloud") & (F.col("saley_n") == "Yes")
    sim = (F.col("src") == "sale") & (F.col("product_line") == "sim")
    acct = (F.col("src") == "account") & (F.col("customer_id") != 0)
    n_cloud, n_sim, n_acct = F.count_if(cloud), F.count_if(sim), F.count_if(acct)
    return rows.groupBy("customer_id").agg(
        F.when(n_cloud > 0, n_cloud).alias("cloud_count"),
        _sorted_labels(F.when(cloud, F.col("group"))).alias("cloud_groups"),
        F.when(n_acct > 0, F.count_if(acct & (F.col("temporary") == 0))).alias("account_count"),
        F.sum(F.when(acct & (F.col("temporary") == 1), F.col("temporary"))).cast("bigint").alias("temp_sales"),
        _sorted_labels(F.when(acct, F.col("group"))).alias("account_groups"),
        _sorted_labels(F.when(acct, F.col("groupcategory"))).alias("account_categories"),
        F.when(n_sim > 0, n_sim).alias("sim_count"),
    )


def add_sales_figures(rows: DataFrame, rollups: DataFrame) -> DataFrame:
    """``rows`` with customer yes/no, total sales for their product, temporary sales and group labels."""
    r = rollups.withColumnRenamed("customer_id", "r_customer_id")
    joined = rows.join(r, F.col("customer_id") == F.col("r_customer_id"), "left")
    cid, product = F.col("customer_id"), F.col("product")
    total = (
        F.when(cid == 0, F.lit(0))
        .when(product == "product_a", F.col("account_count"))
        .when(product == "product_b", F.coalesce(F.col("cloud_count"), F.lit(0)))
        .when(product == "product_c", F.col("sim_count"))
        .otherwise(F.lit(1))
    )
    return joined.select(
        *rows.columns,
        F.when(cid.isNotNull() & (cid != 0), F.lit("Yes")).otherwise(F.lit("No")).alias("sales_yes_or_no"),
        total.cast("bigint").alias("total_sales"),
        F.coalesce(F.col("temp_sales"), F.lit(0)).cast("bigint").alias("local_temp_sales"),
        F.coalesce(F.col("cloud_groups"), F.col("account_groups")).alias("group"),
        F.col("account_categories").alias("group_category"),
    )


def product_sales_figures(leads: DataFrame, rollups: DataFrame) -> DataFrame:
    """Per lead: customer yes/no, total sales for its product, temporary sales and group labels."""
    return add_sales_figures(leads.select("leadid", "customer_id", "product").distinct(), rollups)


def staged_leads(leads: DataFrame, opportunities: DataFrame, campaigns: DataFrame, customers: DataFrame,
                 product_sales: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, dedupe: bool = False) -> DataFrame:
    """The staging rows: recent live leads with cost, opportunity value and sales figures.

    All lookups run on the few key columns of a lead; the wide rows, with their
    long texts, are joined once at the end.
    """
    since = add_months(as_date(as_of).replace(day=1), -STAGING_MONTHS_BACK)
    recent = distinct_leads(
        leads.filter(
            (F.col("date_entered") >= F.expr(f"TIMESTAMP_NTZ'{since.isoformat()} 00:00:00'"))
            & F.col("status").isNotNull() & (F.col("status") != EXCLUDED_STATUS)
        )
    ).select(*LEAD_COLUMNS)
    keys = recent.select("leadid", "product", "accountid", "customer_id", "campaignnum", "date_entered")
    costed = add_campaign_costs(keys, campaigns.distinct())
    valued = add_opportunity_values(costed, opportunities, customers, dedupe)
    found = add_sales_figures(valued, customer_rollups(customers, product_sales)).select("leadid", *FOUND_COLUMNS)
    media = F.when(F.col("media").isNull() | (F.col("media") == ""), F.lit("NoMedia")).otherwise(F.col("media"))
    return (
        recent.withColumn("media", media)
        .join(found, "leadid", "left")
        .select(*LEAD_COLUMNS, *FOUND_COLUMNS)
    )


def _one_per_lead(staged: DataFrame) -> DataFrame:
    return staged.dropDuplicates(["leadid"])


def staging_kpis(staged: DataFrame) -> DataFrame:
    """Number of leads, conversion rate and exact median lifetime over distinct leads.

    The exact median keeps one count per distinct lifetime value, a buffer
    bounded by the range of lifetimes in days, not by the number of leads.
    """
    leads = _one_per_lead(staged)
    total = F.count(F.lit(1))
    converted = F.count_if(F.col("sales_yes_or_no") == "Yes")
    return leads.agg(
        total.alias("total_leads"),
        converted.alias("converted_leads"),
        F.when(total > 0, F.lit(100.0) * converted / total).alias("conversion_pct"),
        F.median("leadlifetime").cast("double").alias("median_lifetime_days"),
    )


def roi_by_campaign(staged: DataFrame) -> DataFrame:
    """Per campaign and entry month: leads, cost, won value and return on cost (USD)."""
    grouped = staged.filter(F.col("campaignnum").isNotNull()).groupBy(
        "campaignnum", month_start("date_entered").alias("entry_month")
    ).agg(
        F.count_distinct("leadid").alias("leads"),
        F.sum("cost_per_lead_usd").alias("cost_usd"),
        F.sum("opportunity_sale").alias("won_usd"),
    )
    cost = F.col("cost_usd")
    roi = F.when(cost.isNull() | (cost == 0), F.lit(None)).otherwise(
        (F.coalesce(F.col("won_usd"), F.lit(0)) - cost).cast("double") / cost.cast("double")
    )
    return grouped.select("campaignnum", "entry_month", "leads", "cost_usd", "won_usd", roi.alias("roi"))


def funnel_by_product(staged: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per product: leads, leads with a live opportunity, converted leads and value by bucket."""
    with_opp = opportunities.filter(F.col("is_deleted") == F.lit(False)).select(
        F.col("leadid").alias("opp_leadid")
    ).distinct()
    leads = _one_per_lead(staged)
    joined = leads.join(with_opp, leads.leadid == with_opp.opp_leadid, "left")
    return joined.groupBy("product").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("opp_leadid").isNotNull()).alias("with_opportunity"),
        F.count_if(F.col("sales_yes_or_no") == "Yes").alias("converted"),
        F.sum("opportunity_sale").cast("decimal(28,2)").alias("won_value"),
        F.sum("opportunity_failed").cast("decimal(38,2)").alias("failed_value"),
        F.sum("open_opportunity").cast("decimal(38,2)").alias("open_value"),
    )


def lifetime_quantiles(leads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of lead lifetime per product and entry month (mergeable sketches)."""
    rows = leads.select("leadid", "product", "date_entered", "leadlifetime").distinct().filter(
        F.col("leadlifetime").isNotNull()
    )
    q = F.percentile_approx("leadlifetime", [0.5, 0.9], accuracy)
    return rows.groupBy("product", month_start("date_entered").alias("entry_month")).agg(
        F.count(F.lit(1)).alias("leads"), q.alias("q")
    ).select("product", "entry_month", "leads", F.col("q")[0].cast("int").alias("p50"),
             F.col("q")[1].cast("int").alias("p90"))


def distinct_customers(leads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per entry month and product (HyperLogLog++), exact row counts."""
    rows = leads.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != 0))
    return rows.groupBy(month_start("date_entered").alias("entry_month"), "product").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"), F.count(F.lit(1)).alias("lead_rows")
    )


def store_customer_sketches(leads: DataFrame, path: str, precision: int = 15) -> None:
    """Store a sketch of the distinct customers of each month and product in ``leads``, replacing only those months.

    A sketch takes up to 2^``precision`` bytes and is off by about 0.6%.
    """
    rows = leads.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != 0))
    sketches = rows.groupBy(month_start("date_entered").alias("entry_month"), "product").agg(
        F.hll_sketch_agg("customer_id", precision).alias("customers"), F.count("*").alias("lead_rows"))
    overwrite_partitions(sketches, path, ["entry_month"])


def customers_by_quarter(sketches: DataFrame) -> DataFrame:
    """Distinct customers of each quarter and product, merged from monthly sketches: a customer of several months counts once."""
    return sketches.groupBy(quarter_start("entry_month").alias("quarter"), "product").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"), F.sum("lead_rows").alias("lead_rows"))


def source_conversion(leads: DataFrame) -> DataFrame:
    """Per lead-source bucket and entry month, over all products: leads, converted, conversion rate."""
    rows = distinct_leads(leads).filter(F.col("status").isNotNull() & (F.col("status") != EXCLUDED_STATUS))
    grouped = rows.groupBy(blank_bucket("lead_source").alias("lead_source"),
                           month_start("date_entered").alias("entry_month")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("status") == "Converted").alias("converted")
    )
    return grouped.withColumn("conversion_pct", F.lit(100.0) * F.col("converted") / F.col("leads"))


# ---------------------------------------------------------------------------
# Jobs over a folder of extracts
# ---------------------------------------------------------------------------

STAGING_TABLE = "stg_leads"


def _staged(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return staged_leads(t.leads, t.opportunities, t.campaigns, t.customers, t.product_sales, as_of)


def staging_rows(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rows of the staging table, newest entries first, computed (not stored)."""
    return _staged(spark, source_dir, as_of).orderBy(F.col("date_entered").desc(), "leadid")


def lead_staging_load(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily full reload: publish the staging rows as the new table version."""
    return replace_table(staging_rows(spark, source_dir, as_of), STAGING_TABLE, view=STAGING_TABLE, namespace=dataset_namespace(source_dir))


def campaign_cost_per_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return campaign_costs(t.leads, t.campaigns)


def opportunity_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return opportunity_values(t.leads, t.opportunities, t.customers)


def customer_sales_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return customer_rollups(t.customers, t.product_sales)


def product_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return product_sales_figures(t.leads, customer_rollups(t.customers, t.product_sales))


def b2b_kpis(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging_kpis(_staged(spark, source_dir, as_of))


def campaign_roi(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return roi_by_campaign(_staged(spark, source_dir, as_of))


def conversion_funnel(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return funnel_by_product(_staged(spark, source_dir, as_of), Tables(spark, source_dir).opportunities)


def lead_lifetime_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime_quantiles(Tables(spark, source_dir).leads)


def distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_customers(Tables(spark, source_dir).leads)


def lead_source_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_conversion(Tables(spark, source_dir).leads)


def quarterly_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct customers per quarter and product, from stored monthly sketches."""
    path = table_location(spark, "customer_sketches", dataset_namespace(source_dir))
    store_customer_sketches(Tables(spark, source_dir).leads, path)
    return customers_by_quarter(spark.read.schema("product string, customers binary, lead_rows bigint, entry_month date").parquet(path))
