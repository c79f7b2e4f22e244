"""Joins between events that carry a comma-separated id list and the entities named in it.

Containment ("the list contains the id as a substring") is not an equi-join,
and Spark would plan it as a nested loop over all pairs.  ``containment_bridge``
rewrites it exactly as a hash join: every distinct list is cut into its
windows of each id length in use, and a window matches when it equals an id.
The work is linear in the total length of the *distinct* lists, not in
lists x ids, and the events themselves are later joined to the bridge by
plain equality on the list text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.text import stripped


def containment_bridge(lists: DataFrame, ids: DataFrame, list_col: str = "customer_ids",
                       id_col: str = "leadid") -> DataFrame:
    """Distinct (list, id) pairs where the id occurs in the list text as a substring.

    ``lists`` holds the list column, ``ids`` the id column (any extra columns are
    ignored).  Matching is case-sensitive and untrimmed.  The set of distinct id
    lengths is the only thing collected to the driver; it is bounded by the
    longest id, typically a single value.
    """
    distinct_lists = lists.select(list_col).filter(F.col(list_col).isNotNull()).distinct()
    distinct_ids = ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    lengths = sorted(r[0] for r in distinct_ids.select(F.length(id_col)).distinct().collect())
    if not lengths:
        return distinct_lists.select(list_col, F.lit(None).cast("string").alias(id_col)).limit(0)
    parts = []
    for width in lengths:
        windows = (
            distinct_lists.filter(F.length(list_col) >= width)
            .select(list_col, F.explode(F.sequence(F.lit(1), F.length(list_col) - width + 1)).alias("pos"))
            .select(list_col, F.substring(list_col, F.col("pos"), width).alias(id_col))
        )
        sized = distinct_ids.filter(F.length(id_col) == width)
        parts.append(windows.join(sized, id_col).select(list_col, id_col))
    return reduce(DataFrame.unionByName, parts).distinct()


def member_bridge(lists: DataFrame, ids: DataFrame, list_col: str = "customer_ids", id_col: str = "leadid") -> DataFrame:
    """Distinct (list, id) pairs where the id is a whole member of the list, outer white space aside."""
    members = split_members(lists.select(list_col).distinct(), list_col, trim=True).select(list_col, F.col("member").alias(id_col))
    return members.join(ids.select(id_col).distinct(), id_col).select(list_col, id_col).distinct()


def split_members(df: DataFrame, list_col: str = "customer_ids", trim: bool = False,
                  drop_empty: bool = False) -> DataFrame:
    """One row per piece of the list split on ',' (with its position), plus ``list_size``.

    Without ``trim``/``drop_empty`` the pieces are taken exactly as written, so
    ``'a,,b,'`` has four pieces, two of them empty.
    """
    pieces = F.split(F.col(list_col), ",", -1)
    if trim:
        pieces = F.transform(pieces, stripped)
    if drop_empty:
        pieces = F.filter(pieces, lambda x: x != "")
    return df.withColumn("list_size", F.size(pieces)).select(
        "*", F.posexplode(pieces).alias("member_pos", "member")
    )
