"""Customers across sales and billing: their life cycle, what campaigns brought, who stays, what counts twice.

A *bill* is a live feature line of a live invoice; it belongs to the invoice's
customer and counts once, however many copies of the invoice there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import month_start
from bizlens.operators.idlists import split_members
from bizlens.plans import staging
from bizlens.plans.billing import (
    ACCOUNT, BILLED_TYPES, FINAL_BILL, MIN_INVOICE_NUM, SUPPORT_DEPARTMENT, billed_lines, clean_account)
from bizlens.sources.tables import Tables


def bills(feature_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Live feature lines with the customer of their live invoice (``billed_customer_id``)."""
    live = invoices.filter(~F.col("is_deleted")).groupBy("invoice_id").agg(F.min("customer_id").alias("billed_customer_id"))
    lines = feature_lines.filter(~F.col("is_deleted")).select(
        "invoice_id", "invoice_date", "domain", "customer_id", "customer_type", "feature_total_price", "customerinvoicestatus")
    return lines.join(live, "invoice_id")


def first_leads(leads: DataFrame) -> DataFrame:
    """Per customer: its earliest lead, with the smallest lead id among those entered at the same time."""
    known = leads.filter("customer_id <> 0 AND leadid IS NOT NULL")
    first = F.min(F.struct(F.col("date_entered").isNull().alias("undated"), "date_entered", "leadid", "lead_source"))
    return known.groupBy("customer_id").agg(first.alias("first"), F.count_distinct("leadid").alias("leads")).select(
        "customer_id", "leads", F.col("first.leadid").alias("first_leadid"), F.col("first.date_entered").alias("first_lead_at"),
        F.col("first.lead_source").alias("first_lead_source"))


def contacts_per_customer(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Contacts that name one of a customer's leads; one that names several of them counts once.

    Contacts are added up per id list before the lists are split, so a list that
    holds much of the log is one row from there on.
    """
    lists = interactions.filter("customer_ids IS NOT NULL").groupBy("customer_ids").agg(
        F.count("*").alias("contacts"), F.max("date").alias("last_contact_at"))
    owners = leads.filter("customer_id <> 0").select(F.col("leadid").alias("member"), "customer_id").distinct()
    named = split_members(lists, trim=True).join(owners, "member").dropDuplicates(["customer_ids", "customer_id"])
    return named.groupBy("customer_id").agg(F.sum("contacts").alias("contacts"), F.max("last_contact_at").alias("last_contact_at"))


def lifecycle(leads: DataFrame, interactions: DataFrame, customers: DataFrame, product_sales: DataFrame,
              feature_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per customer: first lead, contacts, accounts, sales, bills and whether it left.

    Each source is first reduced to one row per customer; a single grouping then
    puts them side by side.
    """
    sold = ~F.coalesce(F.col("product_line") == "cloud", F.lit(False)) | F.coalesce(F.col("saley_n") == "Yes", F.lit(False))
    billed = bills(feature_lines, invoices).groupBy(F.col("billed_customer_id").alias("customer_id")).agg(
        F.min("invoice_date").alias("first_billed_on"), F.max("invoice_date").alias("last_billed_on"),
        F.sum("feature_total_price").cast("decimal(28,2)").alias("billed_total"),
        F.max(F.coalesce(F.col("customerinvoicestatus") == FINAL_BILL, F.lit(False))).alias("has_final_bill"))
    parts = [
        first_leads(leads).drop("first_leadid"), contacts_per_customer(leads, interactions),
        customers.groupBy("customer_id").agg(F.count_distinct("accountid").alias("accounts")),
        product_sales.groupBy("customer_id").agg(F.count_if(sold).alias("sales")),
        billed, invoices.select("customer_id").distinct(), leads.select("customer_id").distinct(),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    empty = {"leads": 0, "contacts": 0, "accounts": 0, "sales": 0, "has_final_bill": False}
    columns = ["leads", "first_lead_at", "first_lead_source", "contacts", "last_contact_at", "accounts", "sales",
               "first_billed_on", "last_billed_on", "billed_total", "has_final_bill"]
    return rows.filter("customer_id <> 0").groupBy("customer_id").agg(*[F.max(c).alias(c) for c in columns]).fillna(empty)


def billing_return(leads: DataFrame, campaigns: DataFrame, feature_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per campaign and month of entry: cost in shekels against later bills of the customers it brought.

    A customer's bills are credited to its earliest lead, if dated on or after its entry.
    """
    live = staging.distinct_leads(leads.filter(F.col("status") != staging.EXCLUDED_STATUS)).select(
        "leadid", "customer_id", "campaignnum", "date_entered", "lead_source")
    first = first_leads(live).select("customer_id", F.col("first_leadid").alias("leadid"), "first_lead_at")
    daily = bills(feature_lines, invoices).groupBy(F.col("billed_customer_id").alias("customer_id"), "invoice_date").agg(
        F.sum("feature_total_price").alias("billed"))
    credited = daily.join(first, "customer_id").filter(F.col("invoice_date") >= F.to_date("first_lead_at")).groupBy("leadid").agg(
        F.coalesce(F.sum("billed"), F.lit(0)).alias("billed"))
    months = live.join(credited, "leadid", "left").groupBy("campaignnum", month_start("date_entered").alias("entry_month")).agg(
        F.count("*").alias("leads"), F.count("billed").alias("paying_leads"),
        F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(28,2)").alias("billed_ils"))
    costs = campaigns.groupBy(F.col("campaignid").alias("campaignnum"), F.make_date("year", "month", F.lit(1)).alias("entry_month")).agg(
        F.max("cost_per_lead_ils").alias("cost"))
    cost = F.col("cost_ils").cast("double")
    return months.join(costs, ["campaignnum", "entry_month"], "left").withColumn(
        "cost_ils", (F.col("leads") * F.col("cost")).cast("decimal(28,2)")).drop("cost").withColumn(
        "return_on_cost", F.when(cost != 0, (F.col("billed_ils").cast("double") - cost) / cost))


def active_months(feature_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """(domain, customer_id, month, paid): months in which an account paid more than it was credited, final bills aside."""
    lines = bills(feature_lines, invoices).filter(
        F.col("customer_type").isin(*BILLED_TYPES) & ~F.coalesce(F.col("customerinvoicestatus") == FINAL_BILL, F.lit(False)))
    return clean_account(lines).dropna(subset=ACCOUNT).groupBy(*ACCOUNT, month_start("invoice_date").alias("month")).agg(
        F.sum("feature_total_price").alias("paid")).filter("paid > 0")


def cohort_retention(feature_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per month of first billing and month since: accounts and revenue that remain."""
    months = active_months(feature_lines, invoices)
    first = months.groupBy(*ACCOUNT).agg(F.min("month").alias("cohort_month"))
    active = months.join(first, ACCOUNT).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_accounts"), F.sum("paid").cast("decimal(28,2)").alias("revenue"))
    start = active.filter("month = cohort_month").select(
        "cohort_month", F.col("active_accounts").alias("cohort_accounts"), F.col("revenue").alias("first_revenue"))
    last = months.agg(F.max("month")).scalar()
    grid = start.select("*", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rows = grid.join(active, ["cohort_month", "month"], "left").fillna(0, ["active_accounts", "revenue"])
    return rows.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_accounts",
        "active_accounts", "revenue", (100.0 * F.col("active_accounts") / F.col("cohort_accounts")).alias("account_retention_pct"),
        (100.0 * F.col("revenue").cast("double") / F.col("first_revenue").cast("double")).alias("revenue_retention_pct"))


def revenue_changes(feature_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per month: how the month before's revenue became this month's, by what its accounts did.

    One pass over each account's months finds its neighbouring ones.  An account
    that is not active in the month after counts there as lost.
    """
    in_order = Window.partitionBy(*ACCOUNT).orderBy("month")
    months = active_months(feature_lines, invoices).select(
        "month", "paid", F.lag("month").over(in_order).alias("before"), F.lag("paid").over(in_order).alias("paid_before"),
        F.lead("month").over(in_order).alias("after"))
    stayed, change = F.col("before") == F.add_months("month", -1), F.col("paid") - F.col("paid_before")
    next_month = F.add_months("month", 1)
    now = months.select(
        "month", F.col("paid").alias("closing"), F.when(F.col("before").isNull(), F.col("paid")).alias("new_revenue"),
        F.when(~stayed, F.col("paid")).alias("returned"), F.when(stayed & (change > 0), change).alias("expansion"),
        F.when(stayed & (change < 0), -change).alias("contraction"))
    gone = months.filter(F.col("after").isNull() | (F.col("after") != next_month)).select(next_month.alias("month"), F.col("paid").alias("lost"))
    amounts = ["new_revenue", "returned", "expansion", "contraction", "lost", "closing"]
    sums = now.unionByName(gone, allowMissingColumns=True).groupBy("month").agg(*[F.sum(a).alias(a) for a in amounts])
    # From here on there is one row for each calendar month.
    span = now.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    money = "decimal(28,2)"
    rows = calendar.join(sums, "month", "left").select("month", *[F.coalesce(a, F.lit(0)).cast(money).alias(a) for a in amounts])
    rows = rows.withColumn("opening", F.lag("closing", 1, 0).over(Window.orderBy("month")).cast(money))
    kept = F.col("opening") + F.col("expansion") - F.col("contraction") - F.col("lost")
    return rows.select(
        "month", "opening", *amounts,
        F.when(F.col("opening") != 0, 100.0 * kept.cast("double") / F.col("opening").cast("double")).alias("net_retention_pct"))


def survival(feature_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per month since the first bill: accounts at risk, departed and unfinished, and the share that stays.

    An account leaves with its first final bill.  One without a final bill is unfinished:
    it counts as staying up to its last bill, and not at all after that.
    """
    lines = clean_account(bills(feature_lines, invoices).filter(F.col("customer_type").isin(*BILLED_TYPES))).dropna(subset=ACCOUNT)
    month, is_final = month_start("invoice_date"), F.col("customerinvoicestatus") == FINAL_BILL
    accounts = lines.groupBy(*ACCOUNT).agg(F.min(month).alias("first"), F.max(month).alias("last"), F.min(F.when(is_final, month)).alias("left"))
    lasted = F.months_between(F.coalesce("left", "last"), "first").cast("int")
    ends = accounts.groupBy(lasted.alias("months_since")).agg(F.count("left").alias("departed"), F.count_if(F.col("left").isNull()).alias("unfinished"))
    longest = ends.agg(F.max("months_since")).scalar()
    # From here on there is one row for each month of the longest stay.
    months = ends.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), longest)).alias("months_since"))
    rows = months.join(ends, "months_since", "left").fillna(0)
    later = Window.orderBy(F.desc("months_since"))
    rows = rows.withColumn("at_risk", F.sum(F.col("departed") + F.col("unfinished")).over(later))
    stay = F.product(1 - F.col("departed") / F.col("at_risk")).over(Window.orderBy("months_since"))
    return rows.select("months_since", "at_risk", "departed", "unfinished", stay.alias("survival"))


def _won_values(leads: DataFrame, opportunities: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer, cents): won opportunities of a customer's leads, and the profit of each account of its profit-product leads once."""
    is_profit = F.coalesce(F.col("product") == staging.PROFIT_PRODUCT, F.lit(False))
    live = ~F.col("is_deleted") & (F.col("product_type_c") == staging.LIVE_PRODUCT_TYPE)
    won = opportunities.filter(live & F.col("opportunity_mid_status").isin(*staging.WON_STATUSES)).groupBy("leadid").agg(
        F.sum(F.col("product_amount") * F.col("product_price")).alias("value"))
    profits = customers.groupBy("accountid").agg(F.max("estimated_profit").alias("value"))
    accounts = leads.filter(is_profit).select("customer", "accountid").distinct()
    values = leads.filter(~is_profit).join(won, "leadid").select("customer", "value").union(accounts.join(profits, "accountid").select("customer", "value"))
    return values.groupBy("customer").agg((F.sum("value") * 100).cast("bigint").alias("cents"))


def shared_credit(leads: DataFrame, opportunities: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign and month of entry: its part of the value won from the customers it brought, against its cost.

    A customer's first and last lead get 40% each and those between share the rest; two
    leads get halves.  Parts are cut to whole cents, and the first lead gets what is
    left over, so all parts add up to the value won.
    """
    own = F.when(F.col("customer_id") != 0, F.concat(F.lit("customer "), "customer_id")).otherwise(F.concat(F.lit("lead "), "leadid"))
    live = staging.distinct_leads(leads.filter(F.col("status") != staging.EXCLUDED_STATUS)).select(
        "leadid", "product", "accountid", "campaignnum", "date_entered", own.alias("customer"))
    place = F.struct("date_entered", "leadid")
    # Only the ends of a customer's row of leads matter, so it never has to be sorted.
    ends = live.groupBy("customer").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
    values = ends.join(_won_values(live, opportunities, customers), "customer", "left").fillna(0, ["cents"])
    values = values.withColumns({
        "end_part": F.expr("CASE WHEN n = 1 THEN 0 WHEN n = 2 THEN cents div 2 ELSE cents * 40 div 100 END"),
        "inner_part": F.expr("CASE WHEN n > 2 THEN cents * 20 div (100 * (n - 2)) ELSE 0 END")})
    rest = F.col("cents") - F.col("end_part") - F.col("inner_part") * F.greatest(F.col("n") - 2, F.lit(0))
    part = F.when(place == F.col("first"), rest).when(place == F.col("last"), F.col("end_part")).otherwise(F.col("inner_part"))
    months = live.join(values, "customer").groupBy("campaignnum", month_start("date_entered").alias("entry_month")).agg(
        F.count("*").alias("leads"), (F.sum(part).cast("decimal(30,0)") / 100).cast("decimal(28,2)").alias("credited"))
    costs = campaigns.groupBy(F.col("campaignid").alias("campaignnum"), F.make_date("year", "month", F.lit(1)).alias("entry_month")).agg(
        *[F.max(f"cost_per_lead_{c}").alias(f"each_{c}") for c in ("usd", "ils")])
    rows = months.join(costs, ["campaignnum", "entry_month"], "left").withColumns(
        {f"cost_{c}": (F.col("leads") * F.col(f"each_{c}")).cast("decimal(28,2)") for c in ("usd", "ils")})
    returns = {c: F.when(F.col(f"cost_{c}") != 0, (F.col("credited") - F.col(f"cost_{c}")).cast("double") / F.col(f"cost_{c}").cast("double"))
               for c in ("usd", "ils")}
    return rows.select("campaignnum", "entry_month", "leads", "credited", "cost_usd", "cost_ils", *[r.alias(f"return_{c}") for c, r in returns.items()])


def counted_twice(feature_lines: DataFrame, invoices: DataFrame, sales_records: DataFrame, leads: DataFrame,
                  opportunities: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per report and month: the amount reported, and the amount when every item counts once."""
    is_support = F.col("createdbydepartment") == SUPPORT_DEPARTMENT
    sellers = sales_records.groupBy("customer_id").agg(F.count("*").alias("records"), F.count_if(is_support).alias("support"))
    kept = F.when(F.col("invoice_num") >= MIN_INVOICE_NUM, F.coalesce("records", F.lit(1))).otherwise(F.coalesce("support", F.lit(0)))
    copies = invoices.filter(~F.col("is_deleted")).join(sellers, "customer_id", "left").groupBy("invoice_id").agg(
        F.sum(kept).alias("copies")).filter("copies > 0")
    price = F.coalesce("feature_total_price", F.lit(0))
    lines = billed_lines(feature_lines, as_of).join(copies, "invoice_id").select(
        F.lit("billing").alias("report"), F.col("invoice_date").alias("day"),
        (price * F.col("copies")).cast("decimal(28,2)").alias("reported"), price.cast("decimal(28,2)").alias("once"))

    keys = staging.distinct_leads(leads).select("leadid", "product", "accountid", "date_entered")
    as_reported = staging.add_opportunity_values(keys, opportunities, customers).withColumnRenamed("opportunity_sale", "reported")
    both = staging.add_opportunity_values(as_reported.select(*keys.columns, "reported"), opportunities, customers, dedupe=True)
    won = both.select(F.lit("won_value"), F.to_date("date_entered"), F.coalesce("reported", F.lit(0)), F.coalesce("opportunity_sale", F.lit(0)))
    sums = {name: F.sum(name).cast("decimal(38,2)") for name in ("reported", "once")}
    return lines.union(won).groupBy("report", month_start("day").alias("month")).agg(
        F.count("*").alias("items"), F.count_if(F.col("reported") != F.col("once")).alias("affected_items"),
        sums["reported"].alias("reported"), sums["once"].alias("counted_once"),
        (sums["reported"] - sums["once"]).cast("decimal(38,2)").alias("overcount"))


def customer_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return lifecycle(t.leads, t.interactions, t.customers, t.product_sales, t.feature_lines, t.invoices)


def campaign_billing_return(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return billing_return(t.leads, t.campaigns, t.feature_lines, t.invoices)


def billing_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return cohort_retention(t.feature_lines, t.invoices)


def double_count_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return counted_twice(t.feature_lines, t.invoices, t.sales_records, t.leads, t.opportunities, t.customers, as_of)


def account_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of billed accounts that stay, by months since the first bill."""
    t = Tables(spark, source_dir)
    return survival(t.feature_lines, t.invoices)


def campaign_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won value shared among all leads that brought a customer, by campaign month and against its cost."""
    t = Tables(spark, source_dir)
    return shared_credit(t.leads, t.opportunities, t.customers, t.campaigns)


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's billed revenue came out of the month before."""
    t = Tables(spark, source_dir)
    return revenue_changes(t.feature_lines, t.invoices)
