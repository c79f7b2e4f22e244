"""Join helpers that only broadcast what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave the choice to the planner.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large, and a large table falls back to a shuffle
    join (with adaptive execution still free to re-plan from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
