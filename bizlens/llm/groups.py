"""Comparing the members of groups of rows with each other, whatever the groups' sizes.

Similarity operators put rows into groups (hash buckets, clusters) and compare
all members of a group.  Spark shuffles and sorts the rows by group, and each
task walks through its groups one after the other, so it never holds more than
one group and one batch.  A group beyond ``BLOCK`` rows is dealt out as pairs
of blocks, each of which is a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import checkpointed

BLOCK = 1200  # rows; two blocks meet in a matrix of twice that side


def in_blocks(df: DataFrame, group: str, member: str, groups: DataFrame | None = None) -> DataFrame:
    """Split the large groups of ``df`` so that every two members still meet exactly once.

    ``groups`` may give the same rows' ``group`` from a cheaper source, to count them by.
    Adds ``block`` and ``other_block`` and renews ``group``.  In a group whose two blocks
    differ, only members of different blocks are to be compared.
    """
    large = checkpointed((df if groups is None else groups).groupBy(group).count().filter(F.col("count") > BLOCK).withColumnRenamed("count", "group_rows"))
    if large.isEmpty():
        return df.withColumns({"block": F.lit(0), "other_block": F.lit(0)})
    blocks = F.ceil(F.coalesce("group_rows", F.lit(1)) / BLOCK).cast("int")
    return (
        df.join(large, group, "left")
        .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn(group, F.when(F.col("group_rows").isNull(), F.col(group)).otherwise(
            F.xxhash64(group, F.least("block", "other_block"), F.greatest("block", "other_block"))))
        .drop("group_rows")
    )


def by_group(df: DataFrame, group: str, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each group of two or more members, as an Arrow table."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = held[group].to_numpy()
            if keys[0] == keys[-1]:
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            yield from groups(held.slice(0, last), keys[:last])
            held = held.slice(last)
        if held is not None and held.num_rows:
            yield from groups(held, held[group].to_numpy())
        del held
        pa.default_memory_pool().release_unused()

    def groups(table: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(keys)], strict=True):
            if end - start > 1 and (out := work(table.slice(start, end - start))) is not None:
                yield out

    return df.repartition(group).sortWithinPartitions(group).mapInArrow(walk, schema)


def row_parts(matrix: np.ndarray, rows: int = 256) -> Iterator[np.ndarray]:
    """``matrix`` in slices of a few rows, so that calculations on them need little memory."""
    return (matrix[start:start + rows] for start in range(0, len(matrix), rows))


def different_blocks(table: pa.Table, linked: np.ndarray) -> np.ndarray:
    """``linked`` without the diagonal and, in a group of two blocks, without pairs of one block."""
    block = table["block"].to_numpy()
    if (block != table["other_block"].to_numpy()).any():
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    return linked


def stars(linked: np.ndarray, ids: np.ndarray) -> pa.RecordBatch | None:
    """Links (src, dst) from each member to the first member of its connected part of the matrix."""
    label = np.arange(len(ids))
    while True:
        least = np.concatenate([np.where(part, label[None, :], len(ids)).min(axis=1) for part in row_parts(linked)])
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(ids))
    if not moved.any():
        return None
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["src", "dst"])
