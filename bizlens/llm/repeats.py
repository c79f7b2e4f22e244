"""Long passages that a document repeats from an earlier one.

The corpus is read as a De Bruijn graph, whose edges are all stretches of
``WINDOW`` words: an edge leads from its first words to its last ones.  There is
one edge for each word, so edges are not compared one by one.  Neighbours whose
smallest ``KEY``-word gram is the same one form a path, which is filed under that
gram.  If all documents that have the gram share the whole path, nothing branches
off and the path stays one row.  Only paths that branch are opened into edges.

The first place of each path or edge, as document and word, tells which later
places repeat it.  Places that go on side by side with their source are joined
into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.words import mix, text_slices, word_grams, word_hashes
from bizlens.session import checkpointed, stored

WINDOW = 50  # words of an edge, and of the shortest passage that counts
KEY = 16  # words of the gram that a path is filed under
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
MARKS = 1 << 27  # bits, at most, of each table that tells in passing what is known about a gram


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first of the smallest values lies, among every ``width`` neighbours."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at, reach = np.where(values[right] < values[left], right, left), reach + step
    return at


def paths(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """The paths of a batch of texts.

    Returns for each path its text, first word, number of edges and key.  Words are
    counted over the whole batch; the second array tells where each text's start, and
    the last item is a function that hashes the words from ``a`` to ``b``.
    """
    hashes, starts = word_hashes(texts)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    edges = np.flatnonzero(np.arange(len(hashes)) + window <= starts[owner + 1])
    grams = word_grams(hashes, KEY)
    at = _least_of_each(grams, window - KEY + 1)[edges] if len(edges) else edges
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(edges) else edges
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), BASE, np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), pow(BASE, -1, 2**64), np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[:-1])]

    def hash_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))

    return owner[edges[first]], starts, edges[first], np.diff(np.r_[first, len(edges)]), grams[at[first]], hash_words


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set; keys may share one."""
    bits = keys & np.uint64(64 * len(table) - 1)
    return (table[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


def _mark_tables(keys: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of bits: the grams that several documents have, and those where their paths branch.

    The tables grow with the number of such grams up to a bound.  Beyond it, more
    and more paths are opened or kept without need, which costs time but changes no result.
    """
    words = 1 << int(np.clip(np.ceil(np.log2(max(keys.count(), 1) / 4)), 4, np.log2(MARKS / 64)))
    bit = F.expr("shiftleft(1L, CAST(key & 63 AS INT))")
    rows = keys.groupBy(F.shiftright("key", 6).bitwiseAND(F.lit(words - 1).cast("long")).alias("word")).agg(
        F.bit_or(bit).alias("shared"), F.bit_or(F.when(F.col("branches"), bit).otherwise(0)).alias("branching")).toArrow()
    tables = np.zeros((2, words), np.uint64)
    for table, name in zip(tables, ("shared", "branching"), strict=True):
        table[rows["word"].to_numpy()] = rows[name].to_numpy().astype(np.int64).view(np.uint64)
    return tables[0], tables[1]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(id, start, end, source_id, source_start): words of a text that an earlier one has too, ``window`` or more in a row.

    Texts are ordered by ``id_col``, and a passage's source is the first text that
    has it.  Places count words from 0, the end exclusive.  Spans of one text overlap
    where they come from different sources.  Repetition within one id does not count, and
    rows without an id or a text take no part.
    """
    rows = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(rows.dtypes)["id"]

    def whole_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, _, first, edges, keys, hashed = paths(batch.column("text"), window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(keys.view(np.int64)), pa.array(hashed(first, first + edges + window - 1).view(np.int64))],
                ["id", "key", "path"])

    keys = checkpointed(
        rows.mapInArrow(whole_paths, f"id {id_type}, key long, path long").groupBy("key")
        .agg(F.min("id").alias("least"), F.max("id").alias("most"), (F.min("path") != F.max("path")).alias("branches"))
        .filter("least < most").select("key", "branches"))
    shared, branching = _mark_tables(keys)

    def shared_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, starts, first, edges, keys, hashed = paths(batch.column("text"), window)
            opened = _marked(branching, keys)
            parts = np.where(opened, edges, 1) * _marked(shared, keys)
            step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            owner, keys, edges = np.repeat(owner, parts), np.repeat(keys, parts), np.repeat(np.where(opened, 1, edges), parts)
            first = np.repeat(first, parts) + step
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(keys.view(np.int64)), pa.array(hashed(first, first + edges + window - 1).view(np.int64)),
                 pa.array((first - starts[owner]).astype(np.int32)), pa.array((edges + window - 1).astype(np.int32))],
                ["id", "key", "path", "start", "words"])

    places = stored(rows.mapInArrow(shared_paths, f"id {id_type}, key long, path long, start int, words int"), "shared_paths")
    sources = places.groupBy("key", "path").agg(F.min(F.struct("id", "start")).alias("source"), F.max("id").alias("last")).filter("source.id < last")
    # Stored, so that the join reads both sides as they are and can split a path that very many texts have.
    sources = stored(sources.select("key", "path", "source"), "path_sources")
    repeated = places.join(sources, ["key", "path"]).filter("id > source.id").select(
        "id", "start", (F.col("start") + F.col("words")).alias("end"), F.col("source.id").alias("source_id"), F.col("source.start").alias("source_start"))
    # A place that goes on where the one before it does, in the text and in its source, belongs to the same span.
    beside = ["source_id", F.col("start") - F.col("source_start")]
    in_order = Window.partitionBy("id", *beside).orderBy("start")
    new = F.col("start") > F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    spans = repeated.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("id", *(x if isinstance(x, str) else x.alias("shift") for x in beside), "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("source_start").alias("source_start")
    ).select("id", "start", "end", "source_id", "source_start")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(``id_col``, kept, n_words, n_removed) for every row: its words but those in passages that an earlier text has.

    ``kept`` has the other words, one space between them.  All passages are judged on
    the texts as they are, not on what is left of them.  A null or blank text has no
    words.  Rows that share an id are treated alike, and rows without one keep all words.
    """
    places = repeated_spans(docs, id_col, text_col, window).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text")).join(places, F.col("row_id") == F.col("id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            kept, counts = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()  # bytes are split at ASCII white space only
                left = words
                if spans:
                    stays = np.ones(len(words), bool)
                    for span in spans:
                        stays[span["start"]:span["end"]] = False
                    left = [words[i] for i in np.flatnonzero(stays)]
                kept.append(b" ".join(left).decode())
                counts.append((len(words), len(words) - len(left)))
            n_words, n_removed = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), pa.array(kept, pa.string()), pa.array(n_words), pa.array(n_removed)], ["row_id", "kept", "n_words", "n_removed"])

    cut_rows = rows.select("row_id", "text", "spans").mapInArrow(cut, f"row_id {dict(rows.dtypes)['row_id']}, kept string, n_words long, n_removed long")
    return cut_rows.withColumnRenamed("row_id", id_col)
