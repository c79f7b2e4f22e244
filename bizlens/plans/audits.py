"""Checks on the source data before its figures are trusted.

* ``link_counts`` - rows whose link to another table finds nothing or several rows.
* ``concurrent_calls`` - agents who are logged on several calls at the same time.
* ``billing_restated`` - the billing summary without lines that count more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.json import json_id
from bizlens.plans import billing
from bizlens.plans.interactions import LOG_COLUMNS
from bizlens.sources.tables import Tables

Keys = tuple[DataFrame, Column | str]


def link_counts(links: dict[str, tuple[Keys, Keys]]) -> DataFrame:
    """Per link: how many source rows are unset, unmatched, matched once and matched several times, and the join's size.

    ``links`` maps a name to the source rows with their key and the target rows with
    theirs.  All links are counted in one aggregation by key, so neither a very common
    key nor a join that multiplies rows is ever spelled out.
    """
    def keys(name: str, side: Keys, is_source: bool) -> DataFrame:
        rows, key = side
        one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        key = F.col(key) if isinstance(key, str) else key
        return rows.select(F.lit(name).alias("link"), key.cast("string").alias("key"),
                           (one if is_source else none).alias("source"), (none if is_source else one).alias("target"))

    sides = [keys(name, side, i == 0) for name, pair in links.items() for i, side in enumerate(pair)]
    names = F.explode(F.array(*[F.lit(name) for name in links])).alias("link")
    zeros = sides[0].sparkSession.range(1).select(names, F.lit(None).cast("string"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))
    found = reduce(DataFrame.union, sides, zeros.toDF("link", "key", "source", "target")).groupBy("link", "key").agg(
        F.sum("source").alias("source"), F.sum("target").alias("target"))
    unset = F.coalesce(F.col("key") == "", F.lit(True))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("source")).otherwise(0))

    times = F.when(F.col("key").isNull(), 1).otherwise(F.greatest("target", F.lit(1)))
    return found.groupBy("link").agg(
        F.sum("source").alias("source_rows"), total(unset).alias("unset"), total(~unset & (F.col("target") == 0)).alias("unmatched"),
        total(~unset & (F.col("target") == 1)).alias("matched_once"), total(~unset & (F.col("target") > 1)).alias("matched_several"),
        F.sum(F.col("source") * times).alias("joined_rows"))


def source_link_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The links that the nightly loads join over."""
    t = Tables(spark, source_dir)
    entered = F.concat_ws("/", F.year("date_entered"), F.month("date_entered"))
    return link_counts({
        "opportunities.leadid": ((t.opportunities, "leadid"), (t.leads, "leadid")),
        "leads.accountid": ((t.leads, "accountid"), (t.customers, "accountid")),
        "leads.campaignnum": ((t.leads, F.concat(F.col("campaignnum"), F.lit("/"), entered)),
                              (t.campaigns, F.concat_ws("/", "campaignid", "year", "month"))),
        "feature_lines.invoice_id": ((t.feature_lines, "invoice_id"), (t.invoices, "invoice_id")),
        "invoices.customer_id": ((t.invoices, "customer_id"), (t.sales_records, "customer_id")),
        "tasks.project": ((t.tasks, json_id("project")), (t.projects, "id")),
        "tasks.parent_id": ((t.tasks, "parent_id"), (t.tasks, "id")),
        "tasks.completed_by": ((t.tasks, "completed_by"), (t.people, "id")),
    })


def concurrent_calls(interactions: DataFrame) -> DataFrame:
    """Per agent and day with overlapping calls: calls, those that overlap another, and the most at once.

    Calls are first summed by agent and instant.  The calls running at an instant
    are those running at the day's start plus the day's changes up to then, so an
    agent's history is put in order day by day, never in one piece.
    """
    calls = interactions.filter("interaction = 'call' AND status = 'answered' AND admin_user_name IS NOT NULL AND duration > 0").select(
        *LOG_COLUMNS).distinct().select(F.col("admin_user_name").alias("agent"), "date", F.timestamp_add("SECOND", "duration", "date").alias("until"))
    changes = calls.select("agent", F.col("date").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended"), "until").union(
        calls.select("agent", "until", F.lit(0), F.lit(1), F.lit(None))
    ).groupBy("agent", "at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.max("until").alias("until")).withColumn(
        "day", F.to_date("at"))
    change, start = F.col("started") - F.col("ended"), F.when(F.col("started") > 0, F.col("at"))

    days = changes.groupBy("agent", "day").agg(F.sum(change).alias("change"), F.min(start).alias("first_start"))
    by_day = Window.partitionBy("agent").orderBy("day")
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    days = days.select("agent", "day", (F.sum("change").over(by_day) - F.col("change")).alias("carried"), F.min("first_start").over(later).alias("later_start"))

    within = Window.partitionBy("agent", "day").orderBy("at")
    following = F.min(start).over(within.rowsBetween(1, Window.unboundedFollowing))
    starts = changes.join(days, ["agent", "day"]).select(
        "agent", "day", "started", "until", (F.col("carried") + F.sum(change).over(within)).alias("running"),
        F.coalesce(following, "later_start").alias("next_start")).filter("started > 0")
    # Where only one call runs at its start, it overlaps another only if that one starts before its end.
    overlapping = F.when(F.col("running") > 1, F.col("started")).when(F.col("until") > F.col("next_start"), 1).otherwise(0)
    return starts.groupBy("agent", "day").agg(
        F.sum("started").alias("calls"), F.sum(overlapping).alias("overlapping"), F.max("running").alias("most_at_once")).filter("overlapping > 0")


def overlapping_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which an agent is logged on several answered calls at the same time."""
    return concurrent_calls(Tables(spark, source_dir).interactions)


FIGURES = ["total_features", "final_bill", "total_features_difference", "feature_diff_minus_final_bill", "total_decreasing_features"]


def billing_restated(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The figures of the monthly billing summary as reported, and with every feature line counted once."""
    def figures(dedupe: bool, name: str) -> DataFrame:
        summary = billing.summarize_billing(billing.monthly_rows(spark, source_dir, as_of, dedupe))
        amounts = [F.col(figure).cast("decimal(29,2)").alias(figure) for figure in FIGURES]
        return summary.select("invoice_date", *amounts).unpivot("invoice_date", FIGURES, "figure", name)

    both = figures(False, "reported").join(figures(True, "restated"), ["invoice_date", "figure"], "left")
    return both.withColumn("difference", (F.col("reported") - F.col("restated")).cast("decimal(30,2)"))
