"""Count-and-share tables of the dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pct(part: Column, whole: Column, digits: int | None = 1) -> Column:
    """100 x part / whole, rounded half away from zero to ``digits`` (None: unrounded); NULL for 0."""
    raw = F.when(whole > 0, part.cast("decimal(38,10)") * 100 / whole.cast("decimal(38,10)"))
    if digits is None:
        return F.when(whole > 0, F.lit(100.0) * part / whole)
    return F.round(raw, digits).cast("double")


def count_share(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Rows per ``key`` value and their share of all rows, one decimal.

    Grouped counts are small (one row per value); the total is taken from them
    with an unpartitioned window over that handful of rows.
    """
    counts = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("leads"))
    total = F.sum("leads").over(Window.partitionBy())
    return counts.select(name, "leads", pct(F.col("leads"), total).alias("pct"))
