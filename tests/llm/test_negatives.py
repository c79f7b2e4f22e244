"""Hard negatives against a full comparison of all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from bizlens.llm import jobs, negatives
from tests.conftest import data_dir


def _plain(rows, anchors, least=80, k=5):
    """All result rows for distinct ids, by comparing each anchor with every row."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows], np.int64)
    found = set()
    for anchor in anchors:
        at = int(np.flatnonzero(ids == anchor)[0])
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[at] and i != at][:k]:
            top = int(scores[positive])
            hard = [i for i in order if labels[i] != labels[at] and least * top <= 100 * scores[i] <= 100 * top][:k]
            found |= {(anchor, int(ids[positive]), rank, int(ids[i]), top, int(scores[i])) for rank, i in enumerate(hard, 1)}
    return found


def test_embeddings_equal_a_full_comparison(spark):
    folder = data_dir("sf0.1")
    rows = [(r.vec_id, r.label, [math.floor(256 * x) for x in r.embedding]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = [tuple(r) for r in jobs.embedding_negatives(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, [r[0] for r in rows if r[0] % 100 == 0])


def test_ties_copies_and_blocks(spark, monkeypatch):
    # Small blocks, so that cells are cut, queries take turns, and trees have several levels.
    for name, value in {"BLOCK": 200, "ASKED": 20, "LEAF": 8, "SAMPLE": 100}.items():
        monkeypatch.setattr(negatives, name, value)
    draw = random.Random(3)
    rows = [(i * 7919 % 10007, draw.randrange(3), [draw.randrange(-3, 4) for _ in range(4)]) for i in range(1500)]
    rows += [(20000 + i, i % 2, [2, 2, 2, 2]) for i in range(700)]
    anchors = [r[0] for r in rows if r[0] % 20 == 0]
    docs = spark.createDataFrame(rows, "id long, label long, vector array<long>").repartition(9)
    got = [tuple(r) for r in negatives.hard_negatives(docs, F.col("id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, anchors)


def test_searches_meet_their_rows_in_every_partition(spark):
    draw = random.Random(4)
    rows = [(i, draw.randrange(3), [draw.randrange(-9, 10) for _ in range(4)]) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, label long, vector array<long>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # small tables would otherwise end up in one partition
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = {tuple(r) for r in negatives.hard_negatives(docs, F.col("id") % 20 == 0).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == _plain(rows, range(0, 400, 20))


def test_rows_that_take_no_part(spark):
    rows = [(0, 1, [3, 4]), (1, 1, [3, 3]), (2, 2, [3, 3]), (2, 2, [3, 3]), (3, None, [3, 3]), (4, 2, None), (5, 2, [3, None]), (None, 2, [3, 3]), (6, 2, [7]), (7, 2, [])]
    docs = spark.createDataFrame(rows, "id long, label long, vector array<long>").withColumn("cell", F.lit(1))
    got = [tuple(r) for r in negatives.hard_negatives(docs, F.col("id") % 100 == 0).collect()]
    assert sorted(got) == [(0, 1, 1, 2, 21, 21), (0, 1, 2, 2, 21, 21), (0, 1, 3, 6, 21, 21)]
    assert negatives.hard_negatives(docs.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(docs, F.lit(False)).count() == 0
