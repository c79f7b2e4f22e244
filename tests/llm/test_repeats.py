"""Repeated passages against a table of all windows in plain Python."""

import random
import re

from pyspark.sql import functions as F

from bizlens.llm import jobs, repeats
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(rows, window=50):
    """doc_id -> (words, removed words, the text that stays), for distinct ids."""
    first = {}
    texts = sorted((doc_id, WORD.findall(text or "")) for doc_id, text in rows)
    for doc_id, words in texts:
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc_id)
    found = {}
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        found[doc_id] = len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)
    return found


def _got(docs, **options):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(docs, **options).collect()}


def test_made_up_texts_equal_the_plain_table(spark):
    # Made-up texts of few words, so that passages repeat, branch, overlap and repeat within themselves.
    draw = random.Random(5)
    passages = [[draw.choice("abcdefgh") for _ in range(draw.choice([30, 49, 50, 51, 75, 200]))] for _ in range(12)]
    rows = []
    for doc_id in range(300):
        words = []
        for _ in range(draw.randrange(6)):
            part = list(draw.choice(passages))
            if draw.random() < 0.3:
                part[draw.randrange(len(part))] = "x"
            words += part[draw.randrange(20):] + [f"w{draw.randrange(1000)}" for _ in range(draw.randrange(4))]
        rows.append((doc_id * 37 % 1009, draw.choice([" ", "\n", "\t ", "\x0b"]).join(words)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "a " * 300), (2004, "a " * 120), (2005, " ".join("abc") + " é " * 60), (2006, "é " * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    want = _plain(rows)
    assert _got(docs) == want and sum(x[1] > 0 for x in want.values()) > 100
    assert _got(docs, window=20) == _plain(rows, 20)


def test_documents_equal_the_plain_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert _got(docs) == _plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    counts = jobs.document_repeats(spark, data_dir("sf0.01"))
    assert counts.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"] and counts.count() == docs.count()


def test_spans_name_their_source(spark):
    shared = " ".join(f"s{i}" for i in range(80))
    docs = spark.createDataFrame([(1, f"one two {shared} three"), (5, f"{shared} four"), (9, f"five {shared}")], "doc_id long, text string")
    got = sorted(tuple(r) for r in repeats.repeated_spans(docs).collect())
    assert got == [(5, 0, 80, 1, 2), (9, 1, 81, 1, 2)]


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, 1), (None, text, 1), (3, text, 1), (3, text, 1), (4, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.without_repeats(docs).collect())
    assert got == [(0, 0), (0, 0), (3, 0), (3, 0), (4, 60)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
    assert repeats.without_repeats(docs.withColumn("text", F.lit("short"))).agg(F.sum("n_removed")).first()[0] == 0
