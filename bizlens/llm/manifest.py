"""A content-addressed manifest of a dataset, which proves single rows to be unchanged.

The digests of the rows are the leaves of a tree, in which every ``FAN``
neighbours become one parent, whose digest is that of their digests in a row.
The manifest stores a record for each parent: its digest and its children's.
Whoever knows the root can then check one row with a few digests beside it.

Records lie in pages.  A page holds all nodes of up to ``DEPTH`` levels above a
stretch of neighbours, so a tree of any size is stored, and descended, in a few
steps of tasks that each see one page.  A request for a leaf starts at the root
and follows the digits of the leaf's rank from record to record.  At each node
it collects the children that it leaves aside; read backwards, they are the proof.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import checkpointed, stored

FAN = 3
DEPTH = 6  # levels of a page
PROOF = "array<struct<place:int,others:array<string>>>"  # from the leaf up: the node's place in its run, and the run's other nodes
PAGE = "tree string, rank long, nodes long, height int, digest string, parents array<string>, children array<array<string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in front, so that no two rows are written alike; null is a dash."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 within each tree by id and digest, and ``nodes``, the leaves of the tree.

    The rows are sorted in ranges, so a tree that holds most of them is spread over many tasks.
    """
    order = ["tree", "id", "digest"]
    rows = checkpointed(leaves).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpointed(rows.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("rows")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"), F.sum("rows").over(tree).alias("nodes"))
    return rows.join(parts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _with_page(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("page", F.floor(F.col("rank") / FAN**DEPTH))


def _build_page(stretch: pa.Table) -> pa.Table:
    """The page above one stretch of nodes: its records and its top."""
    stretch = stretch.sort_by("rank")
    level, nodes, height = stretch["digest"].to_pylist(), stretch["nodes"][0].as_py(), 0
    parents, children = [], []
    while nodes > 1 and height < DEPTH:
        runs = [level[i:i + FAN] for i in range(0, len(level), FAN)]
        level = [sha256("".join(run).encode()).hexdigest() for run in runs]
        parents, children = parents + level, children + runs
        nodes, height = -(-nodes // FAN), height + 1
    top = [stretch["tree"][0].as_py(), stretch["page"][0].as_py(), nodes, height, level[0], parents, children]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.string()), pa.list_(pa.list_(pa.string()))]
    return pa.table([pa.array([x], kind) for x, kind in zip(top, kinds, strict=True)],
                    ["tree", "rank", "nodes", "height", "digest", "parents", "children"])


def build(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The manifest of ``leaves``: (the leaves with their rank, the stored pages from the leaves up).

    ``leaves`` has tree, id and digest, and may have more columns.  Each value of
    ``tree``, which must not be null, gets a tree of its own, with its leaves in order
    of id, nulls first.  A page whose ``nodes`` is 1 ends its tree, and its digest is
    the root; the root of a single leaf is the leaf itself.
    """
    leaves = checkpointed(_ranked(leaves))
    nodes, pages = leaves, []
    while not pages or not nodes.isEmpty():
        stretches = _with_page(nodes.select("tree", "rank", "nodes", "digest")).groupBy("tree", "page")
        pages.append(stored(stretches.applyInArrow(_build_page, PAGE), "manifest"))
        nodes = pages[-1].filter("nodes > 1")
    return leaves, pages


def roots(pages: list[DataFrame]) -> DataFrame:
    """(tree, digest) of every tree's root."""
    ends = [page.filter("nodes = 1").select("tree", "digest") for page in pages]
    return ends[0] if len(ends) == 1 else ends[0].union(roots(pages[1:]))


def _descend(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``proof`` and ``root`` to the requested nodes, given those of the pages that hold them."""
    columns = requests.columns
    proof_type = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))]))

    def descend(asked: pa.Table, page: pa.Table) -> pa.Table:
        top = page.to_pylist()[0] if asked.num_rows else {"digest": "", "height": 0, "proof": [], "root": None}
        records = dict(zip(top["parents"], top["children"], strict=True)) if asked.num_rows else {}
        proofs = []
        for rank in asked["rank"].to_pylist():
            digest, left_aside = top["digest"], []
            for level in reversed(range(top["height"])):
                children, place = records[digest], rank // FAN**level % FAN
                left_aside.append({"place": place, "others": children[:place] + children[place + 1:]})
                digest = children[place]
            proofs.append(left_aside[::-1] + top["proof"])
        return asked.select(columns).append_column("proof", pa.array(proofs, proof_type)).append_column(
            "root", pa.array([top["root"]] * asked.num_rows, pa.string()))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in requests.dtypes) + f", proof {PROOF}, root string"
    held = pages.withColumn("page", F.col("rank")).groupBy("tree", "page")
    return _with_page(requests).groupBy("tree", "page").cogroup(held).applyInArrow(descend, schema)


def with_proofs(requests: DataFrame, pages: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Add ``proof`` and ``root``, that of the own tree, to ``requests``: all leaves given by ``build``, or some of them.

    If the trees' roots are leaves of a further tree, ``above`` gives its proofs as
    (tree, proof), and the returned proofs lead on to the root of that tree.
    """
    held = None
    for page in reversed(pages):
        ends = page.filter("nodes = 1").withColumn("root", F.col("digest"))
        ends = ends.withColumn("proof", F.array().cast(PROOF)) if above is None else ends.join(above.select("tree", "proof"), "tree")
        held = ends if held is None else ends.unionByName(_descend(page.filter("nodes > 1"), held))
    return _descend(requests, held)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf and the digests beside it lead to."""
    def parent(node: Column, step: Column) -> Column:
        left, right = F.slice(step["others"], F.lit(1), step["place"]), F.slice(step["others"], step["place"] + 1, F.lit(FAN))
        return F.sha2(F.concat(F.array_join(left, ""), node, F.array_join(right, "")).cast("binary"), 256)

    return F.aggregate(proof, digest, parent)


def row_proofs(rows: DataFrame, id_col: str, group_col: str, digest: Column, **more: Column) -> DataFrame:
    """(``id_col``, leaf, subroot, root, proof, and the columns ``more``) for every row.

    Each value of ``group_col``, null included, has a subtree with its rows in order of
    ``id_col``; the subtrees' roots, in order of the value, are joined into one tree.
    Rows without an id come first, repeated rows get a leaf each, and an empty table
    has no root and gives an empty result.
    """
    # A mark before the value keeps null apart from an empty text, and first.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves, pages = build(rows.select(
        F.col(id_col).alias("id"), group.alias("tree"), digest.alias("digest"), *(column.alias(f"more_{name}") for name, column in more.items())))
    groups, group_pages = build(roots(pages).select(F.lit("all").alias("tree"), F.col("tree").alias("id"), "digest"))
    above = checkpointed(with_proofs(groups, group_pages).select(F.col("id").alias("tree"), "proof", "root"))
    top = above.first()
    return with_proofs(leaves, pages, above).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.lit(top and top.root).cast("string").alias("root"),
        "proof", *(F.col(f"more_{name}").alias(name) for name in more))
