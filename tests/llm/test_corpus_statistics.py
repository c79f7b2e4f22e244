"""Shards, mixing, quality, privacy and text probabilities on small corpora."""

import random
import tracemalloc
from collections import Counter
from math import isclose, log10
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bizlens.llm import jobs, katz, mixing, privacy, quality, shards
from tests.conftest import data_dir

DOCS = "doc_id long, text string"


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    odd = spark.createDataFrame([(None, None, 1), (5, "é", 1), (5, "é", 1)], "doc_id long, text string, shard int")
    placed = shards.placed_documents(rows.union(odd)).collect()
    assert len(placed) == 4003
    assert all(r.grown_shard in (r.shard, 8) for r in placed) and any(r.grown_shard == 8 for r in placed)
    assert {r["size"] for r in placed} == {1, 3}
    slots = {}
    for row in placed:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(350 < len(s) < 650 for s in slots.values())
    assert len({r.shard for r in placed if r.doc_id == 5}) == 1
    assert shards.placed_documents(rows.limit(0)).count() == 0


def test_mix_reaches_its_weights_and_passes_shortages_to_siblings(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "de").otherwise("en").alias("lang"), F.lit("ten words " * 5).alias("text"))
    got = mixing.mixed(rows, ["lang"], {("de",): 0.15, ("en",): 0.85}, share=0.5)
    assert set(rows.columns) < set(got.columns)
    taken = {r.lang: r["count"] for r in got.groupBy("lang").count().collect()}
    assert abs(taken["de"] - 450) < 5 and abs(taken["en"] - 2550) < 5
    # German has 600 rows and two readings of them, so the other branch fills what is missing.
    short = mixing.mixed(rows, ["lang"], {("de",): 0.9, ("en",): 0.1}, share=0.5).groupBy("lang").count().collect()
    assert abs(sum(r["count"] for r in short) - 3000) < 5 and {r.lang: r["count"] for r in short}["de"] == 1200
    odd = spark.createDataFrame([(None, None, None), (1, "de", ""), (1, "de", "")], "doc_id long, lang string, text string")
    assert mixing.mixed(odd, ["lang"], {}).count() == 3
    assert mixing.mixed(odd.limit(0), ["lang"], {}).count() == 0


def test_a_large_source_does_not_keep_its_natural_share(spark):
    text = "word " * 300
    rows = [(i, text, lang, "big" if i % 10 else "small") for i in range(1000) for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    drawn = {(r.lang, r.source): r["count"] for r in jobs.mix_documents(docs).groupBy("lang", "source").count().collect()}
    for lang in ("en", "de"):  # a tenth of the rows; the square roots ask for a quarter, or two readings of all there is
        share = drawn[lang, "small"] / (drawn[lang, "small"] + drawn[lang, "big"])
        assert drawn[lang, "small"] == 200 or abs(share - 0.25) < 0.01


def test_quality_ranks_held_out_labels(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = quality.score_documents(docs, labels, ~held_out)
    rows = scores.filter(held_out).join(quality.one_label(labels), "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == label] for label in (1, 0))
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert wins > 0.8


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b c"), (2, "x" * 100000)], DOCS)
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality.score_documents(docs, labels).collect())
    assert quality.score_documents(docs.limit(0), labels).count() == 0


def test_private_data_is_found_and_hidden(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = "Write to ann.lee@mail.example.org, call +44 20 7946 0958, pay 4111 1111 1111 1111 from 10.0.0.7 not 300.1.1.1"
    found = [(kind, text[start:end]) for kind, start, end in privacy.private_spans(text)]
    assert found == [("email", "ann.lee@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    rows = spark.createDataFrame([(1, text), (1, text), (None, None), (2, ""), (3, "é" * 50000)], DOCS)
    assert sorted(len(r.spans) for r in privacy.private_data(rows).collect()) == [0, 0, 0, 4, 4]
    hidden = privacy.without_private_data(rows)
    assert hidden.columns == rows.columns and hidden.filter("text LIKE '%4111%' OR text LIKE '%ann.lee%'").count() == 0
    assert hidden.filter("text IS NULL").count() == 1 and hidden.count() == 5
    assert privacy.private_data(rows.limit(0)).count() == 0


def test_terms_that_disclose_an_entity_are_hidden(spark):
    # Made-up sentences: one nickname always stands beside the same address.
    draw = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=12) + ["Zorblax", "wrote", "zed@mail.example.org"] + draw.choices(words, k=12)) for _ in range(12)]
    texts += [" ".join(draw.choices(words, k=20) + ["wrote"]) for _ in range(60)]
    hidden = privacy.without_private_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert hidden.filter("text LIKE '%Zorblax%'").count() == 0 and hidden.filter("text LIKE '%wrote%'").count() == 72


def test_disclosing_terms_are_hidden_wherever_they_occur(spark):
    # Made-up letters: the name opens the text, the address closes it, and one text has the name alone.
    draw = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(["Zorblax", *draw.choices(words, k=40), "zed@mail.example.org"]) for _ in range(12)]
    texts += [" ".join([*draw.choices(words, k=20), "Zorblax,", *draw.choices(words, k=20), "zorblax"])]
    texts += [" ".join(draw.choices(words, k=40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    assert privacy.without_private_data(docs).filter("lower(text) LIKE '%zorblax%'").count() == 0
    found = {r.doc_id: [texts[r.doc_id][x.start:x.end] for x in r.terms] for r in privacy.private_data(docs).collect()}
    assert found[0] == ["Zorblax"] and found[12] == ["Zorblax,", "zorblax"] and not any(found[i] for i in range(13, len(texts)))


def test_copies_and_fixed_signatures_do_not_hide_a_disclosing_term(spark):
    # Made-up letters: one is there 400 times, and the second name always stands in the same signature.
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    letters = [" ".join([*draw.choices(words, k=30), "Zorblax", *draw.choices(words, k=5), "zed@mail.example.org"]) for _ in range(5)]
    signed = [" ".join([*draw.choices(words, k=30), "Regards, Quillor <quill@mail.example.org> +44 20 7946 0958"]) for _ in range(40)]
    copies = [" ".join([*draw.choices(words, k=30), "Vexmoor", "vex@mail.example.org"])] * 50  # one text proves nothing
    texts = letters + letters[:1] * 400 + signed + copies + [" ".join(draw.choices(words, k=30)) for _ in range(800)]
    hidden = privacy.without_private_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert hidden.filter("text LIKE '%Zorblax%' OR text LIKE '%Quillor%'").count() == 0
    assert hidden.filter("text LIKE '%Vexmoor%'").count() == 50


def test_names_of_every_form_can_disclose_an_entity(spark):
    # Made-up letters: each address comes with a hyphenated name, a user name or an account number.
    draw = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    forms = ["Zorb-Lax", "zorb_42", "@zorbie", "77-310-2046", "O'Zorb"]
    texts = [" ".join([*draw.choices(words, k=30), name, *draw.choices(words, k=9), f"box{i}@mail.example.org", "+44 20 7946 0958"])
             for i, name in enumerate(forms) for _ in range(12)]
    texts += [" ".join([*draw.choices(words, k=20), name, *draw.choices(words, k=20)]) for name in forms]
    texts += [" ".join(draw.choices(words, k=40)) for _ in range(600)]
    hidden = [r.text for r in privacy.without_private_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()]
    assert not [name for name in forms if any(name in text for text in hidden)]
    assert sum(text in set(texts) for text in hidden) == 600  # nothing else is touched


def test_long_lists_of_addresses_are_not_paired_with_every_word(spark):
    # Made-up directories: different texts around the same 10,000 addresses.
    addresses = " ".join(f"p{i}@mail.example.org" for i in range(10_000))
    texts = [" ".join([*(f"v{part}x{i}" for i in range(20_000)), "Zorblax", addresses]) for part in range(4)]
    texts += [f"plain text number {i}" for i in range(200)]
    hidden = privacy.without_private_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert hidden.filter("text LIKE '%Zorblax%' OR text LIKE '%@mail%'").count() == 0


def katz_by_hand(train, text):
    """log10 probability of ``text`` and the sum over all next words after each seen history."""
    pairs = Counter(p for t in train for p in zip(["<s>"] + t, t + ["</s>"], strict=True))
    seen = Counter(w for t in train for w in t + ["</s>"])
    total, size = sum(seen.values()), len(seen)

    def alone(word):
        return (seen[word] + 0.5) / (total + 0.5 * (size + 1))

    shares = katz.kept_shares(Counter(pairs.values()))

    def given(history, word):
        after = {w: n for (h, w), n in pairs.items() if h == history}
        if not after:
            return alone(word)
        kept = sum(n * shares.get(n, 1.0) for n in after.values())
        kept_total = min(kept, sum(after.values()) - 0.5)
        if word in after:
            return after[word] * shares.get(after[word], 1.0) * kept_total / kept / sum(after.values())
        return (1 - kept_total / sum(after.values())) / (1 - sum(map(alone, after))) * alone(word)

    for history in {h for h, _ in pairs}:
        assert isclose(sum(given(history, w) for w in seen) + given(history, "unknown word"), 1)
    return (sum(log10(given(h, w)) for h, w in zip(["<s>"] + text, text + ["</s>"], strict=True)),
            sum(log10(alone(w)) for w in text + ["</s>"]))


def test_text_probabilities_equal_a_model_by_hand(spark):
    draw = random.Random(7)
    texts = [" ".join(draw.choices("a b c d e f g h".split(), weights=range(1, 9), k=draw.randrange(30))) for _ in range(60)]
    texts += [None, "", "A b\tA", "new words a b", texts[0]]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS + ", n int")
    got = katz.score_texts(rows, F.col("doc_id") % 5 == 1).collect()
    split = [(t or "").lower().split() for t in texts]
    train = [t for i, t in enumerate(split) if i % 5 != 1]
    known = {w for t in train for w in t}
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for row in got:
        score, base = katz_by_hand(train, split[row.doc_id])
        assert isclose(row.score, score, abs_tol=1e-9) and isclose(row.base_score, base, abs_tol=1e-9)
        assert row.n_tokens == len(split[row.doc_id]) + 1 and row.n_known == 1 + sum(w in known for w in split[row.doc_id])
        assert row.train_tokens == sum(len(t) + 1 for t in train) and row.held_out == (row.doc_id % 5 == 1)
    assert katz.score_texts(rows.limit(0), F.lit(False)).count() == 0


def test_rare_words_are_scored_alike_wherever_their_texts_are_read(spark):
    draw = random.Random(11)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(40)], weights=[1 / (i + 1) ** 2 for i in range(40)], k=draw.randrange(1, 12))) for _ in range(48)]
    texts[3], texts[41] = "only here w0", "w1 only w0 here here"  # the second is held out and far from the first
    split = [t.split() for t in texts]
    train = [t for i, t in enumerate(split) if i % 5 != 1]
    for parts in (1, 16):
        rows = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), parts), DOCS)
        got = {r.doc_id: r for r in katz.score_texts(rows, F.col("doc_id") % 5 == 1).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(split):
            score, base = katz_by_hand(train, text)
            assert isclose(got[i].score, score, abs_tol=1e-9) and isclose(got[i].base_score, base, abs_tol=1e-9)


def test_text_probabilities_take_little_disk(spark):
    context = spark.sparkContext

    def files():
        """Sizes of all shuffle and checkpoint files of the session."""
        kept = context._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        shuffled = {kept.apply(i).getPath(): kept.apply(i).length() for i in range(kept.size())}
        return shuffled | {str(f): f.stat().st_size for f in Path(context.getConf().get("spark.checkpoint.dir")).rglob("*") if f.is_file()}

    draw = np.random.default_rng(12)
    texts = [" ".join(f"word{i}" for i in draw.zipf(1.3, 1000) % 100_000) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(2)
    before = files()
    katz.score_texts(rows, F.col("doc_id") % 5 == 1).write.format("noop").mode("overwrite").save()
    taken = sum(size for name, size in files().items() if name not in before)
    assert 0 < taken < 2 * sum(map(len, texts))


def test_scoring_a_block_of_texts_takes_little_memory():
    size = 1 << 19
    tokens = np.r_[0, np.random.default_rng(13).zipf(1.1, size) % 60_000]
    tokens[-1] = 0
    row = {"words": pa.scalar(katz.packed(np.arange(60_000) * 7919)), "tokens": pa.scalar(katz.packed(tokens)),
           "held_out": pa.scalar([False] * np.count_nonzero(tokens[1:] == 0), pa.list_(pa.bool_()))}
    block = katz.Block(row)
    seen = np.r_[np.bincount(block.token, minlength=60_000), np.bincount(block.pair)]
    sent = pa.Table.from_batches([katz.requests(0, block.keys(), seen[None], 16)])
    added = pa.concat_tables(katz.add_up(1)(sent.slice(at, 1)) for at in range(sent.num_rows))
    answered = pa.scalar(added.select(["range", "totals"]).to_pylist(), pa.list_(pa.struct([("range", pa.int64()), ("totals", pa.binary())])))
    del block, seen
    tracemalloc.start()
    try:
        block = katz.Block(row)
        block.learn(katz.in_order(block.keys(), answered, 1))
        alone, after = katz.KatzModel(size, 60_000, katz.kept_shares({})).log_probabilities(block)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(alone) == 60_000 and np.isfinite(after).all() and len(after) > size // 4
    assert peak < 90 * size  # bytes for each token
