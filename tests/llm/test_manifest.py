"""The dataset manifest against a tree built in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from bizlens.llm import jobs, manifest


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _proof(levels, at):
    others = []
    for level in levels[:-1]:
        start = at - at % 3
        others += [x for i, x in enumerate(level[start:start + 3], start) if i != at]
        at //= 3
    return others


def _expected(rows):
    """doc_id -> (leaf, subroot, root, digest of the proof), for distinct ids."""
    leaves = {}
    for row in rows:
        leaf = _digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))
        leaves.setdefault(row[1], []).append((row[0], leaf))
    groups = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    trees = {group: _levels([leaf for _, leaf in sorted(leaves[group])]) for group in groups}
    top = _levels([trees[group][-1][0] for group in groups])
    found = {}
    for place, group in enumerate(groups):
        for at, (doc_id, leaf) in enumerate(sorted(leaves[group])):
            others = _proof(trees[group], at) + _proof(top, place)
            found[doc_id] = leaf, trees[group][-1][0], top[-1][0], _digest(*others)
    return found


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def test_manifest_equals_a_plain_tree(spark):
    # 2,400 rows in one source need two pages of records; the others hold 1 to 28 rows.
    sources = ["hot"] * 2400 + [None] * 3 + [""] + ["é"] * 28 + ["z"] * 9 + ["Z"] * 4
    rows = [(i * 7919 % 10007, source, None if i % 5 else "de", i, None if i % 11 == 0 else f"line {i}\nü" if i % 2 else "one line")
            for i, source in enumerate(sources)]
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    # The texts are changed for the test: documents that had a line break must fail.
    changed = manifest.row_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))
    found = manifest.row_proofs(spark.createDataFrame(rows, SCHEMA), "doc_id", "source", manifest.row_digest(*fields, F.col("text")), received=changed)
    got = found.select("*", manifest.folded(F.col("leaf"), F.col("proof")).alias("own"), manifest.folded(F.col("received"), F.col("proof")).alias("other")).collect()
    proofs = {r.doc_id: (r.leaf, r.subroot, r.root, _digest(*[x for step in r.proof for x in step.others])) for r in got}
    assert proofs == _expected(rows) and len(got) == len(rows)
    texts = {row[0]: row[4] or "" for row in rows}
    assert all(r.own == r.root and (r.other == r.root) is ("\n" not in texts[r.doc_id]) for r in got)


def test_repeated_rows_missing_ids_and_empty_tables(spark, scratch_dir):
    rows = [(None, None, None, None, None), (None, None, None, None, None), (4, "a", "en", 1, "x"), (4, "a", "en", 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.document_proofs(spark, scratch_dir).withColumn("end", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == 4 and all(r.end == r.root for r in got) and len({r.root for r in got}) == 1
    empty = spark.createDataFrame([], "doc_id long, source string, root string")
    assert manifest.row_proofs(empty, "doc_id", "source", manifest.row_digest(F.col("root"))).count() == 0


def test_some_leaves_can_be_asked_for(spark):
    leaves = spark.range(1000).select(F.lit("t").alias("tree"), "id", F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("digest"))
    ranked, pages = manifest.build(leaves)
    found = manifest.with_proofs(ranked.filter("id % 100 = 5"), pages)
    checked = found.select(manifest.folded(F.col("digest"), F.col("proof")).alias("end"), "root").collect()
    assert len(checked) == 10 and all(r.end == r.root for r in checked)
