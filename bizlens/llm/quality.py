"""Quality scores: boosted trees over histograms of document statistics.

Every text is reduced to a fixed list of statistics (``FEATURES``).  Spark fits
gradient-boosted trees on binned statistics of all labelled rows; the fitted
trees are then flattened into arrays, which every task walks for whole batches
of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import checkpointed

FEATURES = [
    "log_bytes", "log_words", "bytes_per_word", "upper_share", "digit_share", "space_share", "newline_share",
    "stop_share", "pipe_share", "symbol_share", "exclamation_share", "other_mark_share", "non_ascii_share",
    "distinct_word_share", "repeated_word_share", "distinct_line_share",
]


def _byte_groups() -> np.ndarray:
    """256 x 10 matrix that sums a byte histogram into groups of characters."""
    groups = [
        range(ord("A"), ord("Z") + 1), b"0123456789", b" ", b"\n", b".,;:?'\"", b"|", b"*#$%&@^~+=", b"!",
        b"()[]{}<>/\\-_`", range(128, 256),
    ]
    table = np.zeros((256, len(groups)))
    for column, members in enumerate(groups):
        table[list(members), column] = 1
    return table


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a null text counts as empty, whose statistics are all zero."""
    groups = _byte_groups()
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in enumerate(texts):
        if not text:
            continue
        raw = text.encode("utf-8", "surrogatepass")
        words, lines = text.split(), text.split("\n")
        n, n_words = len(raw), max(len(words), 1)
        shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ groups / n
        out[row] = [
            np.log1p(n), np.log1p(len(words)), n / n_words, *shares,
            len(set(words)) / n_words, sum(map(eq, words, words[1:])) / n_words, len(set(lines)) / len(lines),
        ]
    return out


def with_statistics(df: DataFrame, text_col: str = "text", out: str = "statistics") -> DataFrame:
    """Replace ``text_col`` by the array of its statistics, named ``out``."""

    @F.pandas_udf("array<double>")
    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(text_statistics(texts.tolist())))

    return df.withColumn(out, statistics(F.col(text_col))).drop(*({text_col} - {out}))


class FlatTrees:
    """Boosted trees as parallel arrays: node ``i`` goes to ``left[i]`` if its feature is at most ``threshold[i]``.

    A leaf points to itself, so walking every row ``depth`` steps ends in its leaf.
    """

    def __init__(self, prior: float):
        self.prior = prior  # the score where no tree could be fitted
        self.roots: list[int] = []
        self.feature, self.threshold, self.left, self.right, self.value = [], [], [], [], []
        self.depth = 0

    @classmethod
    def of(cls, model: GBTClassificationModel) -> FlatTrees:
        flat = cls(0.5)
        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            flat.roots.append(flat._add(tree._java_obj.rootNode(), weight))
            flat.depth = max(flat.depth, tree.depth)
        for name in ("feature", "threshold", "left", "right", "value"):
            setattr(flat, name, np.array(getattr(flat, name)))
        return flat

    def _add(self, node, weight: float) -> int:
        here = len(self.value)
        inner = node.subtreeDepth() > 0
        self.feature.append(node.split().featureIndex() if inner else 0)
        self.threshold.append(node.split().threshold() if inner else np.inf)
        self.value.append(0.0 if inner else weight * node.prediction())
        self.left.append(here)
        self.right.append(here)
        if inner:
            self.left[here] = self._add(node.leftChild(), weight)
            self.right[here] = self._add(node.rightChild(), weight)
        return here

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not self.roots:
            return np.full(len(rows), self.prior)
        margin, at = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[at, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            margin += self.value[node]
        return 1 / (1 + np.exp(-2 * margin))


def fit(labelled: DataFrame, features: str = "statistics", label: str = "quality", trees: int = 20, depth: int = 4,
        bins: int = 64, seed: int = 7) -> FlatTrees:
    """Fit on all rows of ``labelled``; with one class only, the score is that class's smoothed share.

    Rows whose label is null are ignored.  The rows are reduced to 16 numbers
    each before they get here, so the fit reads little whatever the texts' length.
    """
    rows = checkpointed(
        labelled.filter(F.col(label).isNotNull())
        .select(array_to_vector(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"))
    )
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return FlatTrees((ones + 1) / (n + 2))
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=0.3, seed=seed)
    return FlatTrees.of(booster.fit(rows))


def with_score(df: DataFrame, model: FlatTrees, features: str = "statistics", out: str = "score") -> DataFrame:
    """Add ``out``, the probability that a row has label 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return df.withColumn(out, score(F.col(features)))


def one_label(labels: DataFrame, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """One label for each key: the more frequent one, 0 on a tie; null keys and labels are left out."""
    return (
        labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(key).agg((F.avg(label) > 0.5).cast("int").alias(label))
    )


def score_documents(docs: DataFrame, labels: DataFrame, learn_from=None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: how likely a labeller would call its text good.

    ``labels`` has doc_id and quality (0 or 1).  ``learn_from`` is a condition on
    doc_id that picks the labelled rows to learn from (default: all).  A null or
    empty text is scored like any other, by its zero statistics; repeated rows each
    get a score, and an empty table gives an empty result.
    """
    rows = checkpointed(with_statistics(docs.select("doc_id", "text")))
    known = rows.join(one_label(labels), "doc_id")
    model = fit(known if learn_from is None else known.filter(learn_from))
    return with_score(rows, model).select("doc_id", "score")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with their columns unchanged.

    The model is fitted on the labelled rows first; each text is then scored
    where it is read, so no text is shuffled.  A null text counts as empty, repeated
    rows stay or go together, and an empty table gives an empty result.
    """
    model = fit(with_statistics(docs.select("doc_id", "text")).join(one_label(labels), "doc_id"))

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics(texts.tolist())) >= least, dtype=bool)

    return docs.filter(good(F.col("text")))
