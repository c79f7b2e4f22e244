"""Forecast of each billed account's feature total for the coming month.

An account's level follows its monthly totals: each month moves it by a part, the
gain, of the distance to that month's total, and by the mean's own share as long as
the history is short.  A gain of 1 repeats the last month, one of 0 takes the mean
of all.  How steady accounts are is learnt: the gain that would have forecast all
earlier months best is used for the coming one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import add_months, as_date
from bizlens.plans.billing import ACCOUNT, monthly_account_totals

GAINS = (0.0, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0)


def _follow(history: Column, gain: Column) -> Column:
    """The level after all months of ``history``, and the sum of the errors that it made on the way."""
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("error"), F.lit(0).alias("months"))

    def step(so_far: Column, total: Column) -> Column:
        months = so_far["months"] + 1
        away = total - so_far["level"]
        return F.struct(
            (so_far["level"] + away * F.greatest(gain, 1.0 / months)).alias("level"),
            (so_far["error"] + F.when(months > 1, F.abs(away)).otherwise(0.0)).alias("error"), months.alias("months"))

    return F.aggregate(history, start, step)


def forecast_totals(totals: DataFrame, months: list[dt.date]) -> DataFrame:
    """(forecast_month, domain, customer_id, last_total, forecast) for accounts with an active total in the month before.

    ``totals`` has the account-month rows of billing.  Each forecast, and the choice of
    its gain, reads only months before its own.  There is one gain for each forecast month.
    Months whose prices are all unknown are passed over; without any other, 0 is forecast.
    """
    active = totals.filter("if_final_bill = 'N' AND domain IS NOT NULL AND customer_id IS NOT NULL").groupBy(*ACCOUNT, "month").agg(
        F.sum("total_features").cast("decimal(28,2)").alias("total"))
    each = F.explode(F.filter(F.lit(months), lambda month: month > F.col("month"))).alias("forecast_month")
    history = F.sort_array(F.collect_list(F.struct("month", "total")))
    accounts = active.select("*", each).groupBy("forecast_month", *ACCOUNT).agg(history.alias("history"))
    tried = accounts.select("*", F.explode(F.lit(list(GAINS))).alias("gain")).withColumn(
        "followed", _follow(F.filter(F.col("history.total").cast("array<double>"), lambda total: total.isNotNull()), F.col("gain")))
    best = tried.groupBy("forecast_month", "gain").agg(F.round(F.sum("followed.error"), 6).alias("error")).groupBy("forecast_month").agg(
        F.min(F.struct("error", "gain"))["gain"].alias("gain"))  # one row for each forecast month
    last = F.element_at("history", -1)
    return tried.join(F.broadcast(best), ["forecast_month", "gain"]).filter(last["month"] == F.add_months("forecast_month", -1)).select(
        "forecast_month", *ACCOUNT, last["total"].alias("last_total"), F.greatest("followed.level", F.lit(0.0)).alias("forecast"))


def account_revenue_forecast(spark: SparkSession, source_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each account's forecast for the coming month, and the one for the current month as a check."""
    current = as_date(as_of).replace(day=1)
    return forecast_totals(monthly_account_totals(spark, source_dir, as_of), [current, add_months(current, 1)])
