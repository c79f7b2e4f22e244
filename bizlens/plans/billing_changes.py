"""Keeping a stored billing table up to date by computing only accounts whose lines changed.

Late corrections touch few accounts, but a full run computes them all.  Each
account's eligible lines are therefore reduced to a fingerprint, which is stored
with the table.  The next run compares fingerprints, computes the accounts that
differ, and copies the stored rows of the others.  Table and fingerprints are
published in one step, so a run that stops halfway leaves both as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import as_date
from bizlens.plans.billing import (
    ACCOUNT,
    account_month_totals,
    backfill_final_bills,
    clean_account,
    eligible_billing_lines,
    monthly_update_rows,
    with_feature_deltas,
)
from bizlens.session import checkpointed
from bizlens.sources.sinks import publish, published, read_snapshot, write_snapshot

TABLE, FINGERPRINTS = "billing_by_account", "billing_fingerprints"


def account_fingerprints(eligible: DataFrame) -> DataFrame:
    """(domain, customer_id, lines, first_sum, second_sum) per account.

    Equal for the same lines in any order; repeated lines count as often as they occur.
    The sums add two hashes of every line, which differ in what they start from.
    """
    columns = [F.col(c) for c in eligible.columns]
    gaps = F.concat(*[c.isNull().cast("int").cast("string") for c in columns])  # a hash skips NULLs and so would mix up columns
    hashed = eligible.select(
        "domain", "customer_id", *[F.xxhash64(F.lit(start), gaps, *columns).cast("decimal(20,0)").alias(f"hash_{start}") for start in (1, 2)])
    return clean_account(hashed).groupBy(*ACCOUNT).agg(
        F.count("*").alias("lines"), F.sum("hash_1").alias("first_sum"), F.sum("hash_2").alias("second_sum"))


def _same_account(left: str, right: str) -> Column:
    """Whether two rows belong to one account, NULL being a value."""
    return F.col(f"{left}.domain").eqNullSafe(F.col(f"{right}.domain")) & F.col(f"{left}.customer_id").eqNullSafe(F.col(f"{right}.customer_id"))


def changed_accounts(now: DataFrame, before: DataFrame) -> DataFrame:
    """Accounts whose fingerprints differ, also those that only one side has."""
    same = F.lit(True)
    for name in ("lines", "first_sum", "second_sum"):
        same = same & F.col(f"n.{name}").eqNullSafe(F.col(f"b.{name}"))
    both = now.alias("n").join(before.alias("b"), _same_account("n", "b"), "full_outer").filter(~same)
    return both.select(*[F.coalesce(f"n.{c}", f"b.{c}").alias(c) for c in ACCOUNT])


def refresh_changed_accounts(feature_lines: DataFrame, invoices: DataFrame, sales_records: DataFrame, folder: str,
                             as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bring the billing table in ``folder`` up to date, and return it with ``account_changed``.

    The rows are those of a full monthly run.  ``account_changed`` marks accounts whose
    lines differ from those of the last run.  A first run, or one for another date,
    computes all accounts and marks them all; a run without changes writes nothing.
    """
    spark, run = feature_lines.sparkSession, as_date(as_of)
    table, prints = f"{folder}/{TABLE}", f"{folder}/{FINGERPRINTS}"
    log = [row for row in published(spark, folder) if row.table == TABLE]
    eligible = eligible_billing_lines(feature_lines, invoices, sales_records, as_of)
    now = checkpointed(account_fingerprints(eligible))
    known = bool(log) and log[-1].run == run
    changed = checkpointed(changed_accounts(now, read_snapshot(spark, prints)) if known else now.select(*ACCOUNT))
    if not known or not changed.isEmpty():
        keyed = eligible.withColumn("account", F.struct(F.trim(F.lower("domain")).alias("domain"), F.trim("customer_id").try_cast("bigint").alias("customer_id")))
        same = F.col("account.domain").eqNullSafe(F.col("c.domain")) & F.col("account.customer_id").eqNullSafe(F.col("c.customer_id"))
        lines = keyed.join(changed.alias("c"), same, "left_semi").drop("account")
        rows = monthly_update_rows(with_feature_deltas(backfill_final_bills(account_month_totals(lines))), as_of)
        if known:
            kept = read_snapshot(spark, table).alias("s").join(changed.alias("c"), _same_account("s", "c"), "left_anti")
            rows = kept.unionByName(rows)
        publish(spark, [write_snapshot(rows, table, run), write_snapshot(now, prints, run)])
    flagged = read_snapshot(spark, table).alias("s").join(changed.withColumn("marked", F.lit(True)).alias("c"), _same_account("s", "c"), "left")
    return flagged.select("s.*", F.coalesce("marked", F.lit(False)).alias("account_changed"))
