"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Vectors are scaled to length one, so a cosine bound is a bound on their
distance.  Each of several tables hashes a vector by a few random projections,
shifted and cut into steps; near vectors fall into the same steps in at least
one table.  Members of a bucket are compared exactly, found links are joined
into components, and within each component all pairs are compared once more,
which counts every vector's links without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.groups import by_group, different_blocks, in_blocks, stars
from bizlens.operators.graph import connected_components
from bizlens.session import checkpointed

STEP = 1.0  # width of a hash step, for vectors of length one
BUCKET_ROWS = 32  # unrelated vectors that may share a bucket on average
MISSED = 1e-3  # share of pairs just at the bound that no table may bring together


def _same_step(distance: float) -> float:
    """Chance that a random projection puts two points of this distance into one step."""
    ratio = STEP / distance
    return math.erf(ratio / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))


def table_sizes(rows: int, least_cosine: float) -> tuple[int, int]:
    """Projections for each table, and tables, so that buckets stay small and near pairs are found."""
    near, far = _same_step(math.sqrt(max(2 - 2 * least_cosine, 1e-6))), _same_step(math.sqrt(2))
    width = max(2, math.ceil(math.log(max(rows / BUCKET_ROWS, 2)) / -math.log(far)))
    return width, math.ceil(math.log(MISSED) / math.log1p(-(near**width)))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """A list array of equally long vectors as a matrix of rows of length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_buckets(vectors: DataFrame, width: int, tables: int, seed: int) -> DataFrame:
    """One row for each vector and table, with the bucket that the table puts it in."""

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                random = np.random.default_rng([seed, int(length)])
                along = random.standard_normal((int(length), tables * width))
                steps = np.floor((unit_rows(part.column("vector")) @ along + random.uniform(0, STEP, tables * width)) / STEP)
                mix = random.integers(1, 2**62, (tables, width), dtype=np.int64) | 1
                with np.errstate(over="ignore"):
                    buckets = (steps.astype(np.int64).reshape(-1, tables, width) * mix).sum(axis=2) + mix[:, 0] * int(length)
                ends = np.arange(0, buckets.size + 1, tables, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, buckets.ravel())], [*part.schema.names, "buckets"])

    hashed = vectors.mapInArrow(hash_rows, "node long, vector array<float>, buckets array<long>" if dict(vectors.dtypes)["vector"]
                                == "array<float>" else "node long, vector array<double>, buckets array<long>")
    table_bucket = F.posexplode("buckets").alias("table", "bucket")
    return hashed.select("node", "vector", table_bucket).select("node", "vector", F.xxhash64("table", "bucket").alias("bucket"))


def linked_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95,
                   seed: int = 11) -> DataFrame:
    """For each row of ``df``: its links, the component they make, and whether it is the one to keep.

    Two rows are linked if the cosine of their vectors is at least ``least_cosine``.
    Returns (``id_col``, n_links, component_id, kept): the number of rows linked
    directly, the smallest id reachable over links, and whether that is the row's own.
    Null, zero and non-finite vectors, and those of another length, link with nothing.
    Equal vectors are compared once and counted as often as they occur; an empty
    table gives an empty result.  A row whose id is null takes part, but a
    component of such rows alone has no id and keeps none of them.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = checkpointed(rows.withColumn("usable", usable(F.col("vector"))))
    distinct = checkpointed(
        rows.filter("usable").groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    width, tables = table_sizes(distinct.count(), least_cosine)

    def compare(table: pa.Table) -> np.ndarray:
        units = unit_rows(table["vector"].combine_chunks())
        return different_blocks(table, units @ units.T >= least_cosine)

    def find(table: pa.Table) -> pa.RecordBatch | None:
        return stars(compare(table), table["node"].to_numpy())

    def count(table: pa.Table) -> pa.RecordBatch:
        links = compare(table) @ table["copies"].to_numpy()
        return pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(links)], ["node", "links"])

    buckets = in_blocks(_with_buckets(distinct.select("node", "vector"), width, tables, seed), "bucket", "node")
    links = checkpointed(by_group(buckets, "bucket", find, "src long, dst long").distinct())
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    components = connected_components(ends, links)
    members = in_blocks(distinct.join(components, "node"), "component", "node")
    counted = by_group(members, "component", count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.join(components, "node", "left").join(counted, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = found.join(least, "component").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.filter("usable").join(found, "vector").select("id", "n_links", "component_id").unionByName(
        rows.filter("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    ).select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
