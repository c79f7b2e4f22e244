"""Exact nearest neighbours of 64-bit codes by multi-index hashing.

A code is cut into segments.  If two codes differ in few bits, at least one
segment differs in very few, so looking up a query's segments, and then all
values one bit away, two bits away and so on, finds neighbours in order of a
growing bound.  A query is finished as soon as its k-th neighbour so far lies
within that bound; only the others are looked up further.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import checkpointed


def sign_code(vector: Column) -> Column:
    """64 bits of a vector: bit i is set if the components i, i + 64, ... have a positive sum.

    Null if the vector is null or empty, or has a null or non-finite component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    sums = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.aggregate(
        F.filter(vector, lambda _, i: i % 64 == bit), F.lit(0.0), lambda total, x: total + x))
    code = F.aggregate(F.transform(sums, lambda total, bit: F.when(total > 0, F.expr("1L")).otherwise(F.expr("0L")) * F.pow(F.lit(2), bit % 32).cast("long")),
                       F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")),
                       lambda s, x: F.struct((s["at"] + 1).alias("at"), F.when(s["at"] < 32, s["low"] + x).otherwise(s["low"]).alias("low"),
                                             F.when(s["at"] >= 32, s["high"] + x).otherwise(s["high"]).alias("high")),
                       lambda s: F.shiftleft(s["high"], 32).bitwiseOR(s["low"]))
    return F.when(finite, code)


def _masks(width: int, bits: int) -> list[int]:
    return [sum(1 << i for i in chosen) for chosen in combinations(range(width), bits)]


def segments_and_width(rows: int) -> tuple[int, int]:
    """Into how many segments of how many bits to cut 64 bits; the last segment may be shorter."""
    segments = math.floor(64 / max(math.log2(max(rows, 2)), 4))  # about one code for each value of a segment, or fewer
    width = math.ceil(64 / max(segments, 1))
    return math.ceil(64 / width), width


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` rows of ``codes`` nearest to each query, ties by smaller id.

    Both tables have id and code (a long).  Rows without a code are left out, a query
    that is itself in ``codes`` finds itself, and fewer than ``k`` rows give shorter
    lists.  Equal codes are searched and found once and then dealt out to their rows.
    """
    by_id = Window.partitionBy("code").orderBy("id")
    members = checkpointed(  # no list needs more than k rows of one code
        codes.filter("code IS NOT NULL").select("code", "id").withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k))
    known = checkpointed(members.filter("place = 1").select("code", F.col("id").alias("least_id")))
    asked = queries.filter("code IS NOT NULL").select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    rows = known.count()
    segments, width = segments_and_width(rows)

    def cut(code: str) -> Column:
        return F.posexplode(F.array(*(
            F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit((1 << min(width, 64 - i * width)) - 1)) for i in range(segments)
        ))).alias("segment", "value")

    index = checkpointed(known.select("code", "least_id", cut("code")))
    open_queries = checkpointed(asked.select("query").distinct())
    found = done = None
    ranked = Window.partitionBy("query").orderBy("distance", "least_id")
    for bits in range(width + 1):
        probes = open_queries.select("query", cut("query")).withColumn("mask", F.explode(F.lit(_masks(width, bits))))
        probes = probes.select("query", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
        met = probes.join(index, ["segment", "value"]).select(
            "query", "code", "least_id", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance")).distinct()
        if found is not None:
            met = met.unionByName(found.join(open_queries, "query", "left_semi")).distinct()
        found = checkpointed(met.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).drop("rank"))
        covered = segments * (bits + 1) - 1  # every code within this distance has been met
        full = found.filter(F.col("distance") <= covered).groupBy("query").count().filter(F.col("count") >= min(k, rows))
        finished = found.join(full, "query", "left_semi")
        done = finished if done is None else done.unionByName(finished)
        open_queries = checkpointed(open_queries.join(full, "query", "left_anti"))
        if open_queries.isEmpty():
            break
    per_query = Window.partitionBy("query_id", "query").orderBy("distance", "id")
    lists = done.join(members, "code").withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
    return (
        asked.join(lists.filter(F.col("rank") <= k), "query")
        .withColumn("rank", F.row_number().over(per_query)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )
