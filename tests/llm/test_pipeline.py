"""All stages of the corpus pipeline over a small corpus with odd rows."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from bizlens.llm import quality

WORDS = "the river runs past an old mill where people bring their grain every week in summer and autumn".split()


def _corpus(spark, folder):
    """Made-up prose of label 1 and made-up junk of label 0, near copies, a private address and odd rows."""
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        text = " ".join(draw.choice(WORDS) + (str(draw.randrange(40)) if draw.random() < 0.2 else "") for _ in range(120)) if good else "$$ BUY! | " * 30
        rows.append((i, text + (" write to ann@example.org" if i % 50 == 1 else ""), "en", f"s{i % 4}"))
        if i % 2:
            labels.append((i, int(good)))
    rows += [(1000 + i, rows[1][1] + f" end {i}", "en", "s1") for i in range(5)]
    rows += [(2000, None, None, None), (2001, "", "en", "s0"), (2002, "", "en", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").withColumn("toxic", F.lit(0)).write.parquet(f"{folder}/labels.parquet")
    return docs


def test_every_stage_takes_effect(spark, scratch_dir):
    docs = _corpus(spark, scratch_dir)
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, scratch_dir).cache()
        seen[name] = kept
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns, name
    good = {r.doc_id for r in seen["quality"].collect()}
    assert sum(i % 3 > 0 for i in good if i < 600) == 400 and not any(i % 3 == 0 for i in good if i < 600)
    assert len({i for i in good if i == 1 or 1000 <= i < 1005}) == 6
    single = [r.doc_id for r in seen["near copies"].collect()]
    assert len([i for i in single if i == 1 or 1000 <= i < 1005]) == 1 and len(single) >= 400
    assert not seen["private data"].filter(F.col("text").contains("ann@example.org")).count()
    assert seen["private data"].filter(F.col("text").contains("[EMAIL]")).count() == 8
    assert set(r.doc_id for r in seen["mix"].collect()) <= set(single)
    assert seen["pieces"].columns == ["doc_id", "token_ids", "decoded"] and seen["pieces"].count() == seen["mix"].count()
    assert corpus_pipeline.run(spark, scratch_dir).count() == seen["pieces"].count()


def test_no_documents_give_no_documents(spark, scratch_dir):
    docs = _corpus(spark, scratch_dir).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir)
        assert docs.count() == 0


def test_good_documents_take_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (None, "a", 1), (3, "a", 1), (3, "a", 1)], "doc_id long, text string, statistics int")
    labels = spark.createDataFrame([(3, 1), (None, 0), (4, None)], "doc_id long, quality int")
    # With one class only, every document gets that class's smoothed share, 3 of 4 here.
    assert quality.good_documents(docs, labels, least=0.7).count() == 4
    assert quality.good_documents(docs, labels.limit(0), least=0.7).count() == 0
