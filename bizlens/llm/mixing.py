"""Mixing sources to target weights by budgets on a tree.

The tree's levels are columns, for example domain, language and source.  A
token budget is handed down from the root: children share their parent's budget
by weight, and a child that has too little text passes what it can't use to its
siblings.  Only what a whole family can't use goes back to the parent's
siblings.  Each leaf then reads its documents in seeded epochs, every epoch in
another order, until its budget is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.common import free_name
from bizlens.operators.sizing import broadcast_if_small
from bizlens.session import checkpointed

NO_VALUE = "(none)"  # the branch of rows without a value
STEPS = 4096  # parts into which a leaf's random order is cut to find where its budget ends


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], total: float, epochs: int, temper: float = 1.0) -> DataFrame:
    """Add ``budget`` to ``leaves``, one row for each combination of ``levels`` with its ``tokens``.

    ``weights`` maps a path from the root, such as ("web", "en"), to its weight among its
    siblings.  The paths that are not named weigh together as much as their share of the
    family's tokens, dealt among them by their tokens to the power of ``temper``: 1 keeps
    their natural shares, 0 makes them equal.
    """
    budgets = None
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        if budgets is None:
            nodes = nodes.withColumn("given", F.lit(float(total)))
        else:
            nodes = nodes.join(budgets.withColumnRenamed("budget", "given"), parent)
        family = Window.partitionBy(*parent)
        named = [F.when(F.concat_ws("\n", *path) == "\n".join(key), float(weight)) for key, weight in weights.items() if len(key) == depth]
        unnamed = F.when(F.coalesce(*named, F.lit(None).cast("double")).isNull(), F.col("tokens"))
        dealt = F.pow(unnamed, F.lit(temper)) / F.sum(F.pow(unnamed, F.lit(temper))).over(family)
        weight = F.coalesce(*named, dealt * F.sum(unnamed).over(family) / F.sum("tokens").over(family))
        nodes = nodes.select(*path, "given", (F.col("tokens") * epochs).cast("double").alias("most"), weight.alias("weight")).filter("weight > 0 AND most > 0")
        # From the child that runs out first: what is left, over the weights left, is the rate at which the others are served.
        order = family.orderBy(F.col("most") / F.col("weight"), *path)
        used = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rate = (F.col("given") - used) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", rate).withColumn("rate", F.max("rate").over(family))
        budgets = nodes.select(*path, F.least("most", F.col("rate") * F.col("weight")).alias("budget"))
    return leaves.join(budgets, levels)


def mixed(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], share: float = 1.0, epochs: int = 2,
          seed: int = 5, text_col: str = "text", epoch: str | None = "epoch", temper: float = 1.0) -> DataFrame:
    """``docs`` drawn to the target weights; a document read in two epochs is there twice.

    The whole budget is ``share`` times the words of ``docs``, and no document is read more
    than ``epochs`` times.  ``temper`` evens out branches without a weight, as in
    ``leaf_budgets``.  ``epoch`` adds the number of the reading.  A document is taken
    if its leaf's budget isn't used up before it.  Rows with the same content share a place
    in the order.  Rows without a value at a level form a branch called ``(none)``; texts
    without words count one token; an empty table gives an empty result.
    """
    names = [free_name(docs, f"level_{i}") for i in range(len(levels))]
    place, tokens = free_name(docs, "place"), free_name(docs, "tokens_of_row")
    values = {name: F.coalesce(F.col(level).cast("string"), F.lit(NO_VALUE)) for name, level in zip(names, levels, strict=True)}
    words = F.greatest(F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)), F.lit(1))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *(F.col(c) for c in docs.columns if not docs.schema[c].dataType.typeName() == "map")), 1)
    rows = docs.withColumns({**values, place: drawn})
    order = checkpointed(rows.select(*names, F.col(place).alias("place"), words.cast("long").alias("tokens")))

    leaves = order.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    leaves = leaf_budgets(leaves, names, weights, total, epochs, temper)
    leaves = leaves.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn(
        "rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)))

    # Where the rest of each budget ends: first among the steps of the order, then within that step.
    step = F.shiftright("place", 63 - STEPS.bit_length() + 1)
    stepped = order.withColumn("step", step)
    before = Window.partitionBy(*names).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = stepped.groupBy(*names, "step").agg(F.sum("tokens").alias("in_step")).withColumn(
        "before", F.coalesce(F.sum("in_step").over(before), F.lit(0)))
    last = steps.join(leaves.select(*names, "rest"), names).filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("in_step")))
    within = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ends = stepped.join(last, [*names, "step"]).withColumn("reached", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    ends = ends.filter(F.col("reached") < F.col("rest")).groupBy(*names).agg(F.max("place").alias("last_place"))
    cuts = checkpointed(leaves.join(ends, names, "left").select(*names, "whole", F.coalesce("last_place", F.lit(-1)).alias("last_place")))

    whole, last_place, reading = free_name(docs, "whole"), free_name(docs, "last_place"), free_name(docs, epoch or "epoch")
    cuts = broadcast_if_small(cuts.withColumnsRenamed({"whole": whole, "last_place": last_place}))
    readings = F.col(whole) + (F.col(place) <= F.col(last_place)).cast("int")
    out = rows.join(cuts, names).withColumn(reading, F.explode(F.when(readings > 0, F.sequence(F.lit(1), readings.cast("int")))))
    return out.select(*docs.columns, *([F.col(reading)] if epoch else []))


def by_length(text_col: str = "text", article_from: int = 1000):
    """A document's domain by its length in characters: ``article`` or ``note``."""
    return F.when(F.length(text_col) >= article_from, "article").otherwise("note")
