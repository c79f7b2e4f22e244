"""Placement of rows in a weighted tree of regions, racks and shards.

At each level a row draws a number for every child, scaled by the child's
weight, and goes to the child with the smallest.  A draw depends on the row's
key and the child's name only.  If a subtree's weight changes, rows move into
or out of that subtree and nowhere else; a shard that joins in a region of its
own therefore takes rows from all others and leaves the rest where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import checkpointed


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of equal weight, dealt to racks and regions in turn."""
    per_region = shards_per_rack * racks_per_region
    return [Shard(i, f"region-{i // per_region}", f"rack-{i // shards_per_rack}") for i in range(shards)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, in a region of its own."""
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _draw(key: Column, children: dict[str, float], level: str) -> Column:
    """Name of the child that ``key`` draws; a child of twice the weight wins twice as often."""
    def cost(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{name}")), 11) + 0.5) / float(2**53)
        return F.struct((-F.log(uniform) / weight).alias("cost"), F.lit(name).alias("name"))

    costs = [cost(*child) for child in sorted(children.items()) if child[1] > 0]
    return (F.least(*costs) if len(costs) > 1 else costs[0])["name"]


def with_shard(df: DataFrame, key_col: str, tree: list[Shard], out: str = "shard") -> DataFrame:
    """Add ``out``, the shard that ``key_col`` draws down the tree.  Null keys share one shard."""
    key = F.coalesce(F.col(key_col).cast("string"), F.lit(""))

    def descend(shards: list[Shard], levels: list[str], path: str) -> Column:
        weights: dict[str, float] = {}
        for shard in shards:
            name = str(getattr(shard, levels[0]))
            weights[name] = weights.get(name, 0.0) + shard.weight
        drawn = _draw(key, weights, path)
        if len(levels) == 1:
            return drawn.cast("int")
        below = None
        for name in sorted(name for name, weight in weights.items() if weight > 0):
            child = descend([x for x in shards if str(getattr(x, levels[0])) == name], levels[1:], f"{path}/{name}")
            below = F.when(drawn == name, child) if below is None else below.when(drawn == name, child)
        return below

    return df.withColumn(out, descend(tree, ["region", "rack", "number"], "tree"))


def with_slots(df: DataFrame, shard_col: str = "shard", out: str = "slot") -> DataFrame:
    """Add ``out``, which numbers the rows of each shard from 0 without gaps.

    Rows are counted for each shard and input partition, and numbered within these
    small groups, so no task holds a whole shard.
    """
    numbered = checkpointed(df.withColumn("row_number_", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("part_", F.shiftright("row_number_", 33))
    counts = numbered.groupBy(shard_col, "part_").agg(F.count("*").alias("rows_"))
    before = Window.partitionBy(shard_col).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard_col, "part_", F.coalesce(F.sum("rows_").over(before), F.lit(0)).alias("offset_"))
    within = Window.partitionBy(shard_col, "part_").orderBy("row_number_")
    return (
        numbered.join(offsets, [shard_col, "part_"])
        .withColumn(out, F.col("offset_") + F.row_number().over(within) - 1)
        .drop("row_number_", "part_", "rows_", "offset_")
    )


def placed_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) for every row of ``docs``.

    size is the text's UTF-8 bytes plus one, and a null text has none; grown_shard is
    the row's place once one more shard has joined.  Repeated rows share a shard and
    get slots of their own; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = even_tree(shards)
    placed = with_shard(with_shard(rows, "doc_id", tree), "doc_id", with_new_shard(tree), "grown_shard")
    return with_slots(placed).select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
