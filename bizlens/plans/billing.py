"""Monthly recurring billing: account-month totals, final bills and their change.

The job follows the billing run of the CSM team:

1. ``eligible_billing_lines`` - feature lines of live invoices of billed product
   types, recent enough, and either from an account's fourth-or-later invoice or
   sold by Support.
2. ``account_month_totals`` - the lines rolled up per cleaned account, invoice
   number, month and name, with the final-bill part, the total clamped at zero and
   the previous row's total.
3. ``backfill_final_bills`` - a final bill is valued at the account's last
   positive monthly total, looking up to two calendar months back.
4. ``with_feature_deltas`` - month-on-month change, 0 when rising from or
   falling to zero.
5. ``monthly_update_rows`` / ``summarize_billing`` - the stored seven-month
   window and the per-month summary view.

All windows are partitioned by the account (domain, customer id), so the whole
chain needs a single shuffle after the roll-up; the per-account row count is
bounded by months x invoice numbers, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import add_months, as_date, month_start, quarter_start
from bizlens.session import checkpointed
from bizlens.sources.sinks import (
    dataset_namespace,
    publish_since,
    published_runs,
    read_since,
    table_location,
)
from bizlens.sources.tables import Tables

MONEY = "decimal(18,2)"
BILLED_TYPES = ("pbx", "product_type_b")
FINAL_BILL = "FINAL BILL"
SUPPORT_DEPARTMENT = "Support"
MIN_INVOICE_NUM = 4
# Billing history is never read before this date, whatever the run date.
HISTORY_FLOOR = dt.date(2024, 12, 1)
INPUT_MONTHS = 12
OUTPUT_MONTHS = 7

ACCOUNT = ["domain", "customer_id"]
ROW_KEY = ["month", "domain", "customer_id", "invoice_num", "customer_name"]


def billed_lines(feature_lines: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Live lines of the billed customer types, from the start of the input window on."""
    return feature_lines.filter(
        F.col("customer_type").isin(*BILLED_TYPES)
        & (F.col("is_deleted") == F.lit(False))
        & (F.col("invoice_date") >= F.lit(input_cut(as_of)))
    ).select(
        "invoice_id", "invoice_date", "domain", "customer_id", "customer_name", "feature_name",
        "feature_total_price", "customerinvoicestatus",
    )


def eligible_billing_lines(feature_lines: DataFrame, invoices: DataFrame, sales_records: DataFrame,
                           as_of: str | dt.date = DEFAULT_AS_OF, dedupe: bool = False) -> DataFrame:
    """Feature lines that count for billing, paired with invoice number and sales department.

    A line pairs with its invoice (inner) and with every sales record of the
    invoice's customer (left), so a customer with two sales records doubles its
    lines, as the source system does.  With ``dedupe``, every line that counts at all
    counts once, and its department is Support if any of the records is.  Literal
    filters reach the Parquet scans.
    """
    lines = billed_lines(feature_lines, as_of)
    live_invoices = invoices.filter(F.col("is_deleted") == F.lit(False)).select(
        "invoice_id", "invoice_num", F.col("customer_id").alias("billed_customer_id")
    )
    sellers = sales_records.select(F.col("customer_id").alias("billed_customer_id"), "createdbydepartment")
    if dedupe:
        support = F.when(F.col("createdbydepartment") == SUPPORT_DEPARTMENT, SUPPORT_DEPARTMENT)
        sellers = sellers.groupBy("billed_customer_id").agg(F.coalesce(F.max(support), F.min("createdbydepartment")).alias("createdbydepartment"))
    paired = lines.join(live_invoices, "invoice_id").join(sellers, "billed_customer_id", "left")
    return paired.filter(
        (F.col("invoice_num") >= MIN_INVOICE_NUM) | (F.col("createdbydepartment") == SUPPORT_DEPARTMENT)
    ).select(
        "invoice_id", "invoice_date", "domain", "customer_id", "customer_name", "feature_name",
        "feature_total_price", "customerinvoicestatus", "invoice_num", "createdbydepartment",
    )


def clean_account(df: DataFrame) -> DataFrame:
    """Account key: lower-cased trimmed domain and the trimmed customer id as BIGINT."""
    return df.withColumn("domain", F.trim(F.lower("domain"))).withColumn(
        "customer_id", F.trim("customer_id").try_cast("bigint")
    )


def account_month_totals(eligible: DataFrame, run_keys: tuple[str, ...] = ()) -> DataFrame:
    """Roll eligible lines up to (month, account, invoice number, name) with the previous total.

    ``run_keys`` (e.g. a run date) keep several independent computations apart.
    """
    is_final = F.col("customerinvoicestatus") == FINAL_BILL
    totals = (
        clean_account(eligible)
        .withColumn("month", month_start("invoice_date"))
        .groupBy(*run_keys, *ROW_KEY)
        .agg(
            F.sum("feature_total_price").alias("raw_total"),
            F.coalesce(F.sum(F.when(is_final, F.col("feature_total_price"))), F.lit(0)).cast(MONEY).alias("final_bill"),
            F.max(is_final.cast("int")).alias("has_final_line"),
        )
        .withColumn("if_final_bill", F.when(F.col("has_final_line") == 1, F.lit("Y")).otherwise(F.lit("N")))
        .withColumn(
            "total_features",
            F.when(F.col("raw_total") < 0, F.lit(0)).otherwise(F.col("raw_total")).cast(MONEY),
        )
    )
    by_row = Window.partitionBy(*run_keys, *ACCOUNT).orderBy("month", "invoice_num", "customer_name")
    return totals.withColumn("prev_month_total", F.lag("total_features").over(by_row)).select(
        *run_keys, "month", "domain", "customer_id", "invoice_num", "customer_name", "raw_total",
        "total_features", "final_bill", "if_final_bill", "prev_month_total",
    )


def _month_index(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 12 + F.month(col) - 1


def backfill_final_bills(totals: DataFrame, run_keys: tuple[str, ...] = ()) -> DataFrame:
    """Value each final bill at the account's last positive total, up to two months back.

    For an account-month m with a 'Y' row: p0 is the largest previous total among
    the account's rows of m; p1 and p2 the largest among its 'N' rows of m-1 and
    m-2.  Range frames over a month index look up exact calendar months, so a
    gap in the history yields NULL rather than another month's value.
    """
    by_month = Window.partitionBy(*run_keys, *ACCOUNT).orderBy("month_idx")
    same = by_month.rangeBetween(0, 0)
    prev_n = F.when(F.col("if_final_bill") == "N", F.col("prev_month_total"))
    looked = (
        totals.withColumn("month_idx", _month_index("month"))
        .withColumn("p0", F.max("prev_month_total").over(same))
        .withColumn("has_final", F.max((F.col("if_final_bill") == "Y").cast("int")).over(same))
        .withColumn("p1", F.max(prev_n).over(by_month.rangeBetween(-1, -1)))
        .withColumn("p2", F.max(prev_n).over(by_month.rangeBetween(-2, -2)))
    )
    applies = F.col("domain").isNotNull() & F.col("customer_id").isNotNull() & (F.col("has_final") == 1)
    valued = (
        F.when(F.col("p0") > 0, F.col("p0"))
        .when(F.col("p0").isNotNull() & (F.col("p1") > 0), F.col("p1"))
        .when(F.col("p0").isNotNull() & (F.col("p2") > 0), F.col("p2"))
        .otherwise(F.col("final_bill"))
    )
    return looked.withColumn("final_bill", F.when(applies, valued).otherwise(F.col("final_bill")).cast(MONEY)).select(
        *run_keys, "month", "domain", "customer_id", "invoice_num", "customer_name", "total_features",
        "final_bill", "if_final_bill", "prev_month_total",
    )


def with_feature_deltas(backfilled: DataFrame) -> DataFrame:
    """Add ``diff_features``: NULL for final bills, 0 when rising from or falling to zero."""
    cur, prev = F.col("total_features"), F.col("prev_month_total")
    diff = (
        F.when(F.col("if_final_bill") == "Y", F.lit(None))
        .when((cur > prev) & (prev == 0), F.lit(0))
        .when((cur == 0) & (prev > 0), F.lit(0))
        .otherwise(cur - prev)
    )
    return backfilled.withColumn("diff_features", diff.cast(MONEY))


def monthly_update_rows(deltas: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rows one monthly run stores: months on or after ``as_of`` minus seven months.

    The cut comes after the windows, which need the older months.
    """
    return deltas.filter(F.col("month") >= F.lit(output_cut(as_of))).select(
        F.col("month").alias("invoice_date"), "domain", "customer_id", "customer_name", "invoice_num",
        F.col("total_features").alias("current_month_total_features"), "final_bill", "if_final_bill",
        "prev_month_total", "diff_features",
    )


def summarize_billing(stored: DataFrame) -> DataFrame:
    """Per month: active total, final bills, sum of changes, changes minus final bills, decreases."""
    is_final = F.col("if_final_bill") == "Y"
    diff = F.col("diff_features")
    return (
        stored.groupBy("invoice_date")
        .agg(
            F.sum(F.when(is_final, F.lit(0)).otherwise(F.col("current_month_total_features"))).alias("total_features"),
            F.sum(F.when(is_final, F.col("final_bill")).otherwise(F.lit(0))).alias("final_bill"),
            F.sum(diff).alias("total_features_difference"),
            F.sum(F.when(diff < 0, diff)).alias("total_decreasing_features"),
        )
        .select(
            "invoice_date", "total_features", "final_bill", "total_features_difference",
            (F.col("total_features_difference") - F.col("final_bill")).alias("feature_diff_minus_final_bill"),
            "total_decreasing_features",
        )
        .orderBy("invoice_date")
    )


def summarize_quarters(summary: DataFrame) -> DataFrame:
    """Monthly summary rolled up by calendar quarter, with change on the previous quarter.

    The input has one row per month, so the unpartitioned ``lag`` runs over a
    handful of rows.
    """
    quarters = summary.groupBy(quarter_start("invoice_date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("total_features").cast("decimal(38,2)").alias("total_features"),
        F.sum("final_bill").cast("decimal(38,2)").alias("final_bill"),
        F.sum("total_features_difference").cast("decimal(38,2)").alias("total_features_difference"),
    )
    order = Window.orderBy("quarter")
    return quarters.withColumn(
        "change_vs_previous", (F.col("total_features") - F.lag("total_features").over(order)).cast("decimal(38,2)")
    ).orderBy("quarter")


def churn_by_month(backfilled: DataFrame) -> DataFrame:
    """Per month: active, newly billed and final-billed accounts, churn rate and lost revenue."""
    accounts = backfilled.filter(F.col("domain").isNotNull() & F.col("customer_id").isNotNull())
    per_account_month = accounts.groupBy(*ACCOUNT, "month").agg(
        F.max((F.col("if_final_bill") == "N").cast("int")).alias("has_active"),
        F.max((F.col("if_final_bill") == "Y").cast("int")).alias("has_final"),
        F.max(F.when(F.col("if_final_bill") == "Y", F.col("final_bill"))).alias("final_value"),
    ).withColumn("first_month", F.min("month").over(Window.partitionBy(*ACCOUNT)))
    monthly = per_account_month.groupBy("month").agg(
        F.sum("has_active").cast("bigint").alias("active_accounts"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_accounts"),
        F.sum("has_final").cast("bigint").alias("final_billed_accounts"),
        F.sum(F.when(F.col("has_final") == 1, F.col("final_value"))).alias("lost_revenue"),
    )
    previous = Window.orderBy("month_idx").rangeBetween(-1, -1)
    prev_active = F.max("active_accounts").over(previous)
    return (
        monthly.withColumn("month_idx", _month_index("month"))
        .withColumn(
            "churn_rate",
            F.when(prev_active > 0, F.col("final_billed_accounts").cast("double") / prev_active),
        )
        .select("month", "active_accounts", "new_accounts", "final_billed_accounts", "churn_rate", "lost_revenue")
        .orderBy("month")
    )


def feature_usage_changes(eligible: DataFrame) -> DataFrame:
    """Per month and feature: paying accounts, adopters, accounts that dropped it, spend.

    One window per (account, feature) finds the neighbouring months of use; an
    adopter is a use whose previous use was not the month before, and a drop is
    emitted into the month after a use that is not followed next month.
    """
    usage = (
        clean_account(eligible.filter(~F.coalesce(F.col("customerinvoicestatus") == FINAL_BILL, F.lit(False))))
        .filter(F.col("domain").isNotNull() & F.col("customer_id").isNotNull())
        .withColumn("month", month_start("invoice_date"))
        .groupBy(*ACCOUNT, "feature_name", "month")
        .agg(F.sum("feature_total_price").alias("spend"))
        .filter(F.col("spend") > 0)
        .withColumn("month_idx", _month_index("month"))
    )
    timeline = Window.partitionBy(*ACCOUNT, "feature_name").orderBy("month_idx")
    marked = usage.withColumn("prev_idx", F.lag("month_idx").over(timeline)).withColumn(
        "next_idx", F.lead("month_idx").over(timeline)
    )
    events = marked.select(
        "feature_name",
        F.explode(
            F.array(
                F.struct(
                    F.col("month").alias("month"),
                    F.lit(1).alias("using"),
                    F.when(F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("month_idx") - 1), 1)
                    .otherwise(0).alias("adopted"),
                    F.lit(0).alias("dropped"),
                    F.col("spend").alias("spend"),
                ),
                F.when(
                    F.col("next_idx").isNull() | (F.col("next_idx") != F.col("month_idx") + 1),
                    F.struct(
                        F.add_months("month", 1).alias("month"),
                        F.lit(0).alias("using"),
                        F.lit(0).alias("adopted"),
                        F.lit(1).alias("dropped"),
                        F.lit(None).cast(usage.schema["spend"].dataType).alias("spend"),
                    ),
                ),
            )
        ).alias("e"),
    ).filter(F.col("e").isNotNull()).select("feature_name", "e.*")
    return (
        events.groupBy("month", "feature_name")
        .agg(
            F.sum("using").cast("bigint").alias("accounts"),
            F.sum("adopted").cast("bigint").alias("adopters"),
            F.sum("dropped").cast("bigint").alias("dropped"),
            F.sum("spend").cast("decimal(28,2)").alias("spend"),
        )
        .filter(F.col("accounts") > 0)
        .select("month", "feature_name", "accounts", "adopters", "dropped", "spend")
    )


def key_conflicts(feature_lines: DataFrame) -> DataFrame:
    """Cleaned account keys that map to more than one customer name or type."""
    keyed = feature_lines.select(
        F.trim(F.lower("domain")).alias("key_domain"),
        F.trim("customer_id").alias("key_customer"),
        "domain", "customer_name", "customer_type",
    ).filter(F.col("key_domain").isNotNull() & F.col("key_customer").isNotNull())
    return (
        keyed.groupBy("key_domain", "key_customer")
        .agg(
            F.count_distinct("customer_name").alias("names"),
            F.count_distinct("customer_type").alias("types"),
            F.count_distinct("domain").alias("raw_domains"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter((F.col("names") > 1) | (F.col("types") > 1))
        .select(
            F.col("key_domain").alias("domain"), F.col("key_customer").alias("customer_id"),
            "names", "types", "raw_domains", "lines",
        )
    )


def revenue_quantiles(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of active account-month totals per month.

    ``percentile_approx`` keeps a bounded sketch per month and merges partial
    sketches across tasks; its rank error is at most n / ``accuracy``.
    """
    active = totals.filter((F.col("if_final_bill") == "N") & F.col("total_features").isNotNull())
    q = F.percentile_approx("total_features", [0.5, 0.9], accuracy)
    return active.groupBy("month").agg(F.count(F.lit(1)).alias("accounts"), q.alias("q")).select(
        "month", "accounts", F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p90")
    )


def as_of_date(value: str | dt.date) -> dt.date:
    return as_date(value)


# ---------------------------------------------------------------------------
# Jobs over a folder of extracts: (spark, source_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _deltas(t: Tables, as_of, dedupe: bool = False) -> DataFrame:
    eligible = eligible_billing_lines(t.feature_lines, t.invoices, t.sales_records, as_of, dedupe)
    return with_feature_deltas(backfill_final_bills(account_month_totals(eligible)))


def input_cut(as_of: str | dt.date) -> dt.date:
    """Earliest invoice date a run as of ``as_of`` reads."""
    return max(HISTORY_FLOOR, add_months(as_of_date(as_of), -INPUT_MONTHS))


def output_cut(as_of: str | dt.date) -> dt.date:
    """Earliest month that a run as of ``as_of`` stores."""
    return add_months(as_of_date(as_of), -OUTPUT_MONTHS)


def eligible_lines_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return eligible_billing_lines(t.feature_lines, t.invoices, t.sales_records, as_of)


def monthly_account_totals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return account_month_totals(eligible_lines_job(spark, source_dir, as_of))


def final_bill_backfill(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return backfill_final_bills(monthly_account_totals(spark, source_dir, as_of))


def feature_deltas(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_feature_deltas(final_bill_backfill(spark, source_dir, as_of)).select(
        "month", "domain", "customer_id", "invoice_num", "customer_name", "total_features",
        "prev_month_total", "if_final_bill", "diff_features",
    )


BILLING_TABLE = "billing_csm_data"
SUMMARY_VIEW = "csm_dashboard"


def monthly_rows(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, dedupe: bool = False) -> DataFrame:
    """The rows that a run as of ``as_of`` stores, computed (not stored)."""
    return monthly_update_rows(_deltas(Tables(spark, source_dir), as_of, dedupe), as_of)


def stored_schema() -> StructType:
    """Columns of the stored billing table."""
    return StructType.fromDDL(
        f"invoice_date date, domain string, customer_id bigint, customer_name string, invoice_num int, current_month_total_features {MONEY}, "
        f"final_bill {MONEY}, if_final_bill string, prev_month_total {MONEY}, diff_features {MONEY}")


def billing_monthly_update(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the monthly billing job and store its months in the month-partitioned billing table.

    All months from the run's first one on are replaced, also those that have no
    rows any more; older months stay.  The stored rows of this run's months are
    returned, and the view ``billing_csm_data`` shows the whole table.
    """
    rows = monthly_rows(spark, source_dir, as_of)
    location = table_location(spark, BILLING_TABLE, dataset_namespace(source_dir))
    cut = output_cut(as_of)
    publish_since(rows, location, "invoice_date", cut, as_of_date(as_of))
    stored = read_since(spark, location, "invoice_date", rows.schema)
    stored.createOrReplaceTempView(BILLING_TABLE)
    return stored.filter(F.col("invoice_date") >= F.lit(cut))


def billing_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh the billing table and summarise the run's months; the view ``csm_dashboard`` spans all stored months."""
    rows = billing_monthly_update(spark, source_dir, as_of)
    summarize_billing(spark.table(BILLING_TABLE)).createOrReplaceTempView(SUMMARY_VIEW)
    return summarize_billing(rows)


def quarterly_billing(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return summarize_quarters(billing_summary(spark, source_dir, as_of))


def churn_and_acquisition(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return churn_by_month(final_bill_backfill(spark, source_dir, as_of))


def feature_adoption(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feature_usage_changes(eligible_lines_job(spark, source_dir, as_of))


def billing_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_conflicts(Tables(spark, source_dir).feature_lines)


def monthly_revenue_quantiles_approx(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue_quantiles(monthly_account_totals(spark, source_dir, as_of))


def month_end_schedule(first: dt.date, last_full: dt.date, final: dt.date) -> list[dt.date]:
    """Run dates: the last day of each month from ``first`` to ``last_full``, then ``final``."""
    runs = []
    month = first.replace(day=1)
    while month <= last_full:
        runs.append(add_months(month, 1) - dt.timedelta(days=1))
        month = add_months(month, 1)
    runs.append(final)
    return runs


ROLLING_TABLE = "billing_csm_history"


def rolling_refresh(spark: SparkSession, tables: Tables, location: str, run_dates: list[dt.date]) -> DataFrame:
    """Replay the monthly job for each run date, each run replacing only its own months.

    The pending runs are computed together (one plan keyed by run date) and then
    published in order.  A replay that was stopped continues after its last
    finished run; one that had finished starts again, over the input as it is now.
    """
    done = published_runs(spark, location)
    pending = [d for d in run_dates if done and d > done[-1].run] or run_dates
    # Runs differ only in their input cut and output months.  Every line is
    # assigned to the pending runs whose input window holds it, and all runs
    # are computed in one plan keyed by run date, then written run by run.
    widest = eligible_billing_lines(tables.feature_lines, tables.invoices, tables.sales_records, min(pending))
    runs = F.array(*[F.lit(d) for d in pending])
    per_run = widest.withColumn(
        "run_as_of",
        F.explode(F.filter(runs, lambda d: F.col("invoice_date") >= F.greatest(
            F.lit(HISTORY_FLOOR), F.add_months(d, -INPUT_MONTHS)))),
    )
    keys = ("run_as_of",)
    deltas = with_feature_deltas(backfill_final_bills(account_month_totals(per_run, keys), keys))
    stored_rows = checkpointed(
        deltas.filter(F.col("month") >= F.add_months(F.col("run_as_of"), -OUTPUT_MONTHS)).select(
            "run_as_of", F.col("month").alias("invoice_date"), "domain", "customer_id", "customer_name",
            "invoice_num", F.col("total_features").alias("current_month_total_features"), "final_bill",
            "if_final_bill", "prev_month_total", "diff_features",
        )
    )
    for run_as_of in pending:
        rows = stored_rows.filter(F.col("run_as_of") == F.lit(run_as_of))
        publish_since(rows, location, "invoice_date", add_months(run_as_of, -OUTPUT_MONTHS), run_as_of)
    return read_since(spark, location, "invoice_date", stored_rows.schema).select(
        "run_as_of", "invoice_date", "domain", "customer_id", "invoice_num", "customer_name",
        "current_month_total_features", "final_bill", "if_final_bill", "prev_month_total", "diff_features",
    )


def billing_rolling_refresh(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored billing table after month-end runs from March of the previous year to ``as_of``."""
    final = as_of_date(as_of)
    first = dt.date(final.year - 1, 3, 1)
    last_full = add_months(final.replace(day=1), -1)
    runs = month_end_schedule(first, last_full, final)
    location = table_location(spark, ROLLING_TABLE, dataset_namespace(source_dir) + f"-{final.isoformat()}")
    return rolling_refresh(spark, Tables(spark, source_dir), location, runs)
