"""Near-duplicate vectors, texts and codes against comparisons of all pairs."""

import random

import numpy as np

from bizlens.llm import nearest, text_links, vector_links


def components(ids, links):
    """Smallest id reachable from each id."""
    lowest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = [(centres[i % 40] + draw.normal(size=16) * 0.09 * (i % 5)).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, kept string")
    usable = np.array(vectors[:302], np.float32).astype(np.float64)
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    near = np.argwhere(np.triu(usable @ usable.T >= 0.95, 1)).tolist()
    lowest = components(range(len(vectors)), near)
    got = {r.vec_id: r for r in vector_links.linked_vectors(rows).collect()}
    assert len(got) == len(vectors)
    for i, row in got.items():
        assert row.n_links == sum(i in pair for pair in near)
        assert row.component_id == lowest[i] and row.kept == (lowest[i] == i)
    assert vector_links.linked_vectors(rows.limit(0)).count() == 0


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_text_classes_equal_all_pairs(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(draw.choices(words, k=60))
    texts = []
    for _ in range(25):
        base = draw.choices(words, k=150)
        texts.append(" ".join(base))
        for changes in (1, 2, 12):
            other = list(base)
            for at in draw.sample(range(150), changes):
                other[at] = "changed"
            texts.append(" ".join(other))
        texts.append(shared + " " + " ".join(draw.choices(words, k=90)))
    texts += [texts[0], texts[0], None, "", " ", "one two", "one two"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    sets = [shingles(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a)
            if (texts[a] or "") == (texts[b] or "") or len(sets[a] & sets[b]) >= 0.8 * max(len(sets[a] | sets[b]), 1)]
    lowest = components(range(len(texts)), near)
    got = {r.doc_id: r for r in text_links.near_copies(rows).collect()}
    assert len(got) == len(texts)
    full = [i for i, t in enumerate(texts) if (t or "").strip()]
    assert {i: got[i].class_id for i in full} == {i: lowest[i] for i in full}
    assert all(got[i].n_links == sum(i in pair for pair in near) for i in full)
    kept = text_links.one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in got.items() if r.kept)
    assert text_links.near_copies(rows.limit(0)).count() == 0


def test_rows_without_an_id_are_compared_too(spark):
    # Made-up rows with a missing id.
    text = " ".join(f"w{i}" for i in range(50))
    rows = spark.createDataFrame([(None, text), (7, text), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in text_links.one_of_each(rows).collect()) == [(0, ""), (7, text)]


def test_segments_cover_every_bit_once():
    for rows in [*range(151), 10**6, 10**12]:
        segments, width = nearest.segments_and_width(rows)
        assert (segments - 1) * width < 64 <= segments * width


def test_nearest_of_few_codes(spark):
    codes = spark.createDataFrame([(i, (i * 0x9E3779B97F4A7C15) % 2**63) for i in range(20)], "id long, code long")
    values = {r.id: r.code for r in codes.collect()}
    want = {(q, d, i) for q in (0, 7) for d, i in sorted(((values[q] ^ values[i]).bit_count(), i) for i in values)[:5]}
    assert {(r.query_id, r.distance, r.id) for r in nearest.nearest_codes(codes, codes.filter("id IN (0, 7)"), 5).collect()} == want


def test_nearest_codes_equal_a_full_search(spark):
    draw = random.Random(5)
    codes = [draw.getrandbits(64) for _ in range(300)]
    codes += [codes[i % 7] ^ (1 << draw.randrange(64)) for i in range(100)] + [codes[0]] * 30
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    rows = spark.createDataFrame(list(enumerate(signed)) + [(999, None)], "id long, code long")
    got = {}
    for row in nearest.nearest_codes(rows, rows.filter("id % 50 = 0 OR id = 999"), 10).collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.distance, row.id))
    assert sorted(got) == [i for i in range(len(codes)) if i % 50 == 0]
    for query, found in got.items():
        want = sorted(((codes[query] ^ c).bit_count(), i) for i, c in enumerate(codes))[:10]
        assert sorted(found) == [(rank, *pair) for rank, pair in enumerate(want, start=1)]
    assert nearest.nearest_codes(rows.limit(0), rows, 3).count() == 0
