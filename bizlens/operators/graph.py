"""Iterative graph jobs on DataFrames: connected components, depths and sums of trees.

All run as a loop of joins and aggregations until nothing changes.  Each
round's state is saved in the shared checkpoint folder, so the lineage stays
one round deep and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import checkpointed, stored


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node") -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has ``node_col``; ``edges`` has ``src`` and ``dst`` (undirected).
    Each round takes the minimum label over a node and its neighbours, then
    shortcuts every label to its own label's label, which roughly halves the
    remaining distance per round.  A node with no edge keeps its own label.
    Returns (``node_col``, ``component``).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = checkpointed(both.filter(F.col("src") != F.col("dst")).distinct())
    labels = checkpointed(nodes.select(F.col(node_col).alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        offered = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        hashed = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        jumped = hashed.alias("h").join(hashed.alias("p"), F.col("h.label") == F.col("p.node"), "left").select(
            F.col("h.node").alias("node"), F.least(F.col("h.label"), F.coalesce(F.col("p.label"), F.col("h.label"))).alias("label")
        )
        updated = checkpointed(jumped)
        changed = updated.alias("u").join(labels.alias("l"), "node").filter(F.col("u.label") != F.col("l.label")).limit(1).count()
        labels = updated
        if changed == 0:
            break
    return labels.select(F.col("node").alias(node_col), F.col("label").alias("component"))


def any_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def chain_depths(parents: DataFrame) -> DataFrame:
    """How far each node is from the end of its chain of parents, and which cycle it lies on.

    ``parents`` has ``node`` (unique) and ``parent`` (a known node); nodes without a
    parent are left out.  Each round doubles the steps that every row looks ahead,
    so a chain takes as many rounds as its length has binary digits, and there is
    one row per node throughout.  Returns (``node``, ``depth``, ``cycle``): depth is
    NULL when the chain runs into a cycle, and ``cycle`` is the smallest node of the
    cycle that the node itself lies on, or NULL.

    Rounds are stored as files.  Spark estimates a join as large as the product of its
    sides, and a checkpoint keeps the estimate: its digits would double with every round
    and fill the driver.
    """
    rows = stored(parents.select("node", F.col("parent").alias("ahead"), F.lit(1).alias("steps"), F.col("parent").alias("least")), "chains")
    links, reach = rows.count(), 1
    while reach <= links and any_rows(rows.filter("ahead IS NOT NULL")):
        there = rows.select(
            F.col("node").alias("ahead"), F.col("ahead").alias("beyond"), F.col("steps").alias("more"), F.col("least").alias("other"))
        rows = stored(rows.join(there.hint("merge"), "ahead", "left").select(
            "node", F.col("beyond").alias("ahead"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.least("least", "other").alias("least")), "chains")
        reach *= 2
    # Whoever still has a node ahead, after more steps than there are links, is going round a cycle.
    circling = rows.filter("ahead IS NOT NULL").select(F.col("ahead").alias("node"), F.lit(True).alias("on_cycle")).distinct()
    return rows.join(circling, "node", "left").select(
        "node", F.when(F.col("ahead").isNull(), F.col("steps")).alias("depth"), F.when(F.col("on_cycle"), F.col("least")).alias("cycle"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Each node's ``values`` added up over the node and all nodes below it.

    ``nodes`` has ``node`` (unique), ``parent`` (NULL or unknown at a root) and the
    columns ``values``, without NULLs; parents must not form a cycle.  Every round
    hands the sums so far to the ancestor twice as far up as the round before.
    """
    rows = stored(nodes.select("node", "parent", *values), "subtrees")
    while any_rows(rows.filter("parent IS NOT NULL")):
        handed = rows.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(f"add_{v}") for v in values])
        above = rows.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        rows = stored(rows.join(above.hint("merge"), "parent", "left").join(handed.hint("merge"), "node", "left").select(
            "node", F.col("next").alias("parent"), *[(F.col(v) + F.coalesce(f"add_{v}", F.lit(0))).alias(v) for v in values]), "subtrees")
    return rows.drop("parent")
