"""Near-duplicate texts: a chosen-path join on the Jaccard similarity of word shingles.

Each text is a set of five-word shingles.  A run of the join splits the texts
recursively: at every node, a text follows the few of its shingles that a hash
of the node picks, and so meets only texts that share them.  Similar sets share
picked shingles often enough to stay together down to a leaf in one of several
runs, while unrelated texts part even if they have a passage in common.

Texts that meet in a leaf are compared by small sketches, which gathers them
into clusters; then each cluster's whole shingle sets are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import free_name, text_key
from bizlens.llm.groups import by_group, different_blocks, in_blocks, row_parts, stars
from bizlens.llm.words import mix, shingle_sets, text_slices
from bizlens.operators.graph import connected_components
from bizlens.session import checkpointed

SPREAD = 1.25  # shared shingles that a pair just at the bound follows together, on average, at each node
MISSED = 1e-3  # share of such pairs that no run may bring to a common leaf
SKETCH = 128  # smallest hashes kept of each set
SKETCH_SLACK = 0.12  # a sketch may understate the similarity by this much


def splits_and_runs(texts: int) -> tuple[int, int]:
    """How often to split, so that texts sharing a common passage part, and how many runs then find every near pair."""
    depth = max(2, math.ceil(math.log10(max(texts, 1)) / 2) - 1)
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-SPREAD * together)
    return depth, math.ceil(math.log(MISSED) / math.log1p(-together))


def leaves(shingles: np.ndarray, least: float, depth: int, runs: int) -> np.ndarray:
    """The leaves that one set reaches, over all runs."""
    if not len(shingles):
        return np.empty(0, np.int64)
    nodes = mix(np.arange(1, runs + 1, dtype=np.uint64))
    limit = np.uint64(min(SPREAD / (least * len(shingles)), 1.0) * (2**64 - 2**11))
    for _ in range(depth):
        drawn = mix(nodes[:, None] ^ shingles[None, :])
        nodes = mix(drawn[drawn <= limit] + np.uint64(1))
    return np.unique(nodes).view(np.int64)


def shared_counts(sets: list[np.ndarray], columns: int = 1024) -> np.ndarray:
    """Matrix of how many elements every two sets have in common."""
    sizes = [len(x) for x in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    new_code = np.cumsum(seen > 1) - 1
    common = seen[code] > 1
    owner, code = owner[common], new_code[code[common]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)), np.float32)  # whole numbers below 2^24 are exact
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, columns):
        low, high = np.searchsorted(code, [start, start + columns])
        table = np.zeros((len(sets), min(columns, int(code[-1]) + 1 - start)), np.float32)
        table[owner[low:high], code[low:high] - start] = 1
        for part, rows in zip(row_parts(total), row_parts(table), strict=True):
            part += rows @ table.T
    return total


def _sketches(docs: DataFrame, least: float, depth: int, runs: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"))
            smallest = [np.sort(x)[:SKETCH].tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array([len(x) for x in sets], pa.int64()), pa.array(smallest, pa.binary()),
                 pa.array([leaves(x, least, depth, runs) for x in sets], pa.list_(pa.int64()))],
                ["id", "key", "size", "sketch", "leaves"])

    return docs.mapInArrow(sketch, f"id {dict(docs.dtypes)['id']}, key binary, size long, sketch binary, leaves array<long>")


def _with_sets(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its shingle set, packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), batch.column("component"), sets],
                                             ["node", "copies", "component", "shingles"])

    return texts.select("node", "copies", "component", "text").mapInArrow(pack, "node long, copies long, component long, shingles binary")


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column.combine_chunks()]


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """One row for each distinct text: key, class_id, keep_id, keep_key, n_links.

    ``key`` is the text's fingerprint.  A class holds the texts that links of at
    least ``least`` similarity join, directly or through others; its first row by id
    (and fingerprint) is the one to keep, named by keep_id and keep_key.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_key(F.col(text_col)).alias("key"))
    depth, runs = splits_and_runs(docs.count())
    distinct = checkpointed(
        _sketches(rows, least, depth, runs).groupBy("key")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least_id"), *(F.first(x).alias(x) for x in ("size", "sketch", "leaves")))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def alike(table: pa.Table) -> pa.RecordBatch | None:
        sizes = np.minimum(table["size"].to_numpy(), SKETCH)
        shared = shared_counts(_unpack(table["sketch"]))
        near = [part / np.maximum(size[:, None], sizes[None, :]) >= least - SKETCH_SLACK
                for part, size in zip(row_parts(shared), row_parts(sizes), strict=True)]
        return stars(different_blocks(table, np.concatenate(near)), table["node"].to_numpy())

    def exact(table: pa.Table) -> pa.RecordBatch:
        sets, nodes = _unpack(table["shingles"]), table["node"].to_numpy()
        sizes = np.array([len(x) for x in sets])
        near = [part / (size[:, None] + sizes[None, :] - part.astype(float)) >= least
                for part, size in zip(row_parts(shared_counts(sets)), row_parts(sizes), strict=True)]
        linked = different_blocks(table, np.concatenate(near))
        links = np.concatenate([part @ table["copies"].to_numpy() for part in row_parts(linked)])
        star = stars(linked, nodes)
        root = dict(zip(star["src"].to_pylist(), star["dst"].to_pylist(), strict=True)) if star else {}
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array([root.get(x, x) for x in nodes.tolist()]), pa.array(links)],
            ["src", "dst", "links"])

    reached = distinct.select("node", F.explode("leaves").alias("leaf"))
    met = reached.join(reached.groupBy("leaf").count().filter("count > 1").select("leaf"), "leaf")
    met = in_blocks(met.join(distinct.select("node", "size", "sketch"), "node"), "leaf", "node", groups=reached)
    candidates = checkpointed(by_group(met, "leaf", alike, "src long, dst long").distinct())
    clusters = connected_components(candidates.select(F.explode(F.array("src", "dst")).alias("node")), candidates)

    members = distinct.select("key", "node", "copies", F.col("least_id").alias("id")).join(clusters, "node")
    same_row = (F.col("r.key") == F.col("m.key")) & F.col("r.id").eqNullSafe(F.col("m.id"))
    texts = rows.alias("r").join(members.alias("m"), same_row).select("node", "copies", "component", "text").dropDuplicates(["node"])
    sets = in_blocks(_with_sets(texts), "component", "node", groups=clusters)
    compared = checkpointed(by_group(sets, "component", exact, "src long, dst long, links long"))
    classes = connected_components(compared.select(F.col("src").alias("node")), compared)
    links = compared.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))

    found = distinct.select("key", "node", "copies", "least_id").join(classes, "node", "left").join(links, "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    first = found.groupBy("component").agg(
        F.min("least_id").alias("class_id"),
        F.min(F.struct(F.col("least_id").isNull().alias("no_id"), "least_id", "key")).alias("keep"))
    return found.join(first, "component").select(
        "key", "class_id", F.col("keep.least_id").alias("keep_id"), F.col("keep.key").alias("keep_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """(``id_col``, class_id, n_links, kept) for every row of ``docs``.

    class_id is the smallest id among the texts that the row's text is linked with,
    directly or through others; n_links counts the rows linked directly, copies
    included; ``kept`` marks the row whose id names the class.  Blank texts equal
    only each other, a null text counts as empty, repeated rows are copies, and an
    empty table gives an empty result.  Rows without an id take part but are kept
    only if their class has no id at all.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"))
    classes = text_classes(docs, id_col, text_col, least)
    return rows.join(classes, "key").select(
        F.col("id").alias(id_col), "class_id", "n_links",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("key") == F.col("keep_key"))).alias("kept"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each class, with all its columns."""
    classes = text_classes(docs, id_col, text_col, least)
    key, keep_id = free_name(docs, "text_key"), free_name(docs, "keep_id")
    keep = classes.filter(F.col("key") == F.col("keep_key")).select(F.col("key").alias(key), F.col("keep_id").alias(keep_id))
    rows = docs.withColumn(key, text_key(F.col(text_col)))
    kept = rows.alias("r").join(keep.alias("k"), (F.col(f"r.{key}") == F.col(f"k.{key}")) & F.col(f"r.{id_col}").eqNullSafe(F.col(f"k.{keep_id}")))
    return kept.select("r.*").dropDuplicates([key, id_col]).select(*docs.columns)
