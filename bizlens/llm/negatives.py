"""Hard negatives for contrastive training, mined by inner product over a cover tree.

The vectors get one more component that brings them all to the same length.  The
larger an inner product with a query then is, the nearer the vector lies to it, and
distances bound inner products.  A cover tree keeps, for each of its nodes, one vector
as its centre and the radius around it that covers all vectors below.  From the
distance of a query to the centre, and the radius, follow the largest and smallest
inner product that the node may hold.  A search skips nodes outside its window of
scores and nodes that can't improve on what it has found, starts with the most
promising leaf, and scores the vectors of the leaves that remain.

The top of the tree is drawn from a sample of bounded size and places every vector in
a cell; each cell, cut into blocks where it is large, gets its own lower levels in the
task that searches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import checkpointed

SAMPLE = 2048  # rows from which the top of the tree is drawn
CELLS = 512  # nodes of the top level, at most
BLOCK = 8192  # rows searched in one task
ASKED = 4096  # queries that a task answers on average
LEAF = 128  # rows of a leaf
FAN = 16  # children of a node, at most
EXACT = 2.0**53  # whole numbers below it are exact in 8-byte floating point


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def lengthened(rows: np.ndarray, norm: float) -> np.ndarray:
    """``rows`` with one more component, which makes each of them ``norm`` long."""
    return np.column_stack([rows, np.sqrt(np.maximum(norm**2 - (rows**2).sum(axis=1), 0))])


def cover(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres among ``points``, which point belongs to which, and how far it lies from it.

    The farthest point becomes the next centre until all lie within half the first
    radius, or there are ``most`` centres.
    """
    centres, owner = [0], np.zeros(len(points), int)
    near = np.linalg.norm(points - points[0], axis=1)
    half = near.max() / 2
    while len(centres) < most and near.max() > half:
        far = int(near.argmax())
        distance = np.linalg.norm(points - points[far], axis=1)
        closer = distance < near
        owner[closer], near[closer] = len(centres), distance[closer]
        centres.append(far)
    return np.array(centres), owner, near


def cover_tree(points: np.ndarray) -> list[list[tuple[int, int, float, np.ndarray]]]:
    """The levels of a tree over ``points``: for each node its parent, centre, covering radius and points below it."""
    distance = np.linalg.norm(points - points[0], axis=1)
    levels = [[(0, 0, float(distance.max()), np.arange(len(points)))]]
    while any(len(below) > LEAF and radius > 0 for *_, radius, below in levels[-1]):
        level = []
        for parent, (_, centre, radius, below) in enumerate(levels[-1]):
            if len(below) <= LEAF or radius == 0:
                level.append((parent, centre, radius, below))
                continue
            centres, owner, near = cover(points[below], FAN)
            level += [(parent, int(below[c]), float(near[owner == i].max()), below[owner == i]) for i, c in enumerate(centres)]
        levels.append(level)
    return levels


def score_bounds(queries: np.ndarray, centres: np.ndarray, radius: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest inner product of each query with vectors within ``radius`` of each centre."""
    both = (queries**2).sum(axis=1, keepdims=True) + norm**2
    away = np.sqrt(np.maximum(both - 2 * queries @ centres.T, 0))
    slack = radius + 1e-6 * norm  # covers rounding
    return (both - (away + slack) ** 2) / 2, (both - np.maximum(away - slack, 0) ** 2) / 2


def _fits(asked: dict[str, np.ndarray], rows: dict[str, np.ndarray], scores: np.ndarray, same_label: bool) -> np.ndarray:
    alike = asked["label"][:, None] == rows["label"][None, :]
    other = asked["id"][:, None] != rows["id"][None, :]
    return (alike == same_label) & other & (scores >= asked["low"][:, None]) & (scores <= asked["high"][:, None])


def search(asked: dict[str, np.ndarray], rows: dict[str, np.ndarray], norm: float, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of each query's ``k`` best fitting rows, best first; -inf where there are fewer."""
    order = np.argsort(rows["id"], kind="stable")
    rows = {name: values[order] for name, values in rows.items()}
    levels = cover_tree(lengthened(rows["vector"], norm))
    scores, ids = np.full((len(asked["id"]), k), -np.inf), np.full((len(asked["id"]), k), np.iinfo(np.int64).max)
    open_, upper = np.ones((len(asked["id"]), 1), bool), np.empty((0, 0))
    for level in levels:
        parent, centre, radius = (np.array(x) for x in list(zip(*level, strict=True))[:3])
        lower, upper = score_bounds(asked["vector"], rows["vector"][centre], radius, norm)
        open_ = open_[:, parent] & (upper >= np.maximum(asked["low"], asked["enough"])[:, None]) & (lower <= asked["high"][:, None])
    upper = np.where(open_, upper, -np.inf)
    first = upper.argmax(axis=1)

    def visit(leaf: int, who: np.ndarray) -> None:
        below = np.sort(levels[-1][leaf][3])
        some, here = {name: values[who] for name, values in asked.items()}, {name: values[below] for name, values in rows.items()}
        found = some["vector"] @ here["vector"].T
        found = np.where(_fits(some, here, found, same_label), found, -np.inf)
        all_scores = np.column_stack([scores[who], found])
        all_ids = np.column_stack([ids[who], np.broadcast_to(here["id"], found.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
        scores[who], ids[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)

    for leaf in np.unique(first):
        visit(leaf, np.flatnonzero((first == leaf) & open_[:, leaf]))
    for leaf in np.argsort(-upper.max(axis=0)):
        who = np.flatnonzero(open_[:, leaf] & (first != leaf) & (upper[:, leaf] >= scores[:, -1]))
        if len(who):
            visit(leaf, who)
    return scores, ids


class Candidates:
    """Rows (id, label, vector) placed in the cells of the tree's top level."""

    def __init__(self, rows: DataFrame, norm: float, count: int):
        self.norm = norm
        # The sample is spread evenly by a checksum of the id, and is the same in every run.
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
        self.sample = {"id": sample["id"].to_numpy(), "label": sample["label"].to_numpy(), "vector": _matrix(sample["vector"])}
        tops = lengthened(self.sample["vector"], norm)
        chosen = cover(tops, int(np.clip(count // BLOCK * 4, 1, CELLS)))[0]
        self.centres = self.sample["vector"][chosen]
        centres = tops[chosen]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = lengthened(_matrix(batch.column("vector")), norm)
                away = np.sqrt(np.maximum(2 * norm**2 - 2 * points @ centres.T, 0))
                cell = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell])], [*batch.schema.names, "cell", "away"])

        self.rows = checkpointed(rows.mapInArrow(place, "id long, label long, vector array<double>, cell int, away double"))
        cells = self.rows.groupBy("cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        self.cells = cells.orderBy("cell").toPandas()  # no more than CELLS rows

    def best(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """(request, rank, id, score): the ``k`` best rows for each request.

        ``asked`` has request, id, label and vector, and the window of scores, low to
        high.  Rows of the request's own id don't count; rows of its label count only
        if ``same_label`` is set, and the others only if not.  Equal scores go by id.
        """
        norm, sample, turns = self.norm, self.sample, max(1, -(-asked.count() // ASKED))
        cells, radius = self.cells["cell"].to_numpy(), self.cells["radius"].to_numpy()
        centres = self.centres[cells]

        def columns(table: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
            return {name: _matrix(table[name]) if name == "vector" else table[name].to_numpy() for name in table.schema.names}

        def choose_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in (whole.slice(at, 1024) for at in range(0, whole.num_rows, 1024)):
                    one = {name: _matrix(batch.column(name)) if name == "vector" else batch.column(name).to_numpy() for name in batch.schema.names}
                    scores = one["vector"] @ sample["vector"].T
                    scores = np.where(_fits(one, sample, scores, same_label), scores, -np.inf)
                    # The sample alone has k rows as good as this, so worse ones are not wanted.
                    enough = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)
                    lower, upper = score_bounds(one["vector"], centres, radius, norm)
                    who, where = np.nonzero((upper >= np.maximum(one["low"], enough)[:, None]) & (lower <= one["high"][:, None]))
                    chosen = batch.take(pa.array(who))
                    yield pa.RecordBatch.from_arrays(
                        [*chosen.columns, pa.array(enough[who]), pa.array(cells[where].astype(np.int32))], [*chosen.schema.names, "enough", "cell"])

        def answer(some: pa.Table, rows: pa.Table) -> pa.Table:
            if not some.num_rows or not rows.num_rows:
                return pa.table({"request": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
            some = some.combine_chunks()
            scores, ids = search(columns(some), columns(rows.select(["id", "label", "vector"])), norm, k, same_label)
            who, place = np.nonzero(scores > -np.inf)
            return pa.table({"request": some["request"].to_numpy()[who], "id": ids[who, place], "score": scores[who, place].astype(np.int64)})

        def with_blocks(df: DataFrame) -> DataFrame:
            return df.join(F.broadcast(asked.sparkSession.createDataFrame(self.cells[["cell", "blocks"]])), "cell")  # no more than CELLS rows

        # Both sides' keys need the same types: equal numbers of different types go to different partitions.
        key = ["cell", "block", "turn"]
        visits = asked.mapInArrow(choose_cells, "request long, id long, label long, vector array<double>, low double, high double, enough double, cell int")
        visits = with_blocks(visits).withColumns({
            "block": F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)), "turn": F.pmod(F.xxhash64("request"), F.lit(turns)).cast("int")})
        rows = with_blocks(self.rows).withColumns({
            "block": F.pmod(F.xxhash64("id"), "blocks").cast("int"), "turn": F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))})
        found = visits.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(answer, "request long, id long, score long")
        order = Window.partitionBy("request").orderBy(F.desc("score"), "id")
        return checkpointed(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def in_whole_numbers(df: DataFrame, vector_col: str = "vector", steps: int = 256) -> DataFrame:
    """``df`` with vectors cut to whole numbers of 1/``steps``, which makes scores exact; vectors with a null or non-finite component go."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.filter(finite).withColumn(vector_col, F.transform(vector_col, lambda x: F.floor(x.cast("double") * steps)))


def hard_negatives(df: DataFrame, is_anchor: Column, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` picks.

    Ids, labels and the components of vectors are whole numbers, and scores are inner
    products.  Each anchor has as positives its ``positives`` best rows of its own label.
    For each of them, the negatives are the best rows of other labels that score no more
    than the positive, and at least ``least_percent`` of it.  Equal scores go by the
    smaller id.  Rows with a null id, label, vector or component take no part; missing
    components of shorter vectors count as 0.  A row is never its own positive, nor are
    rows that share its id, and of several anchors with one id the least by label and
    vector counts.  An anchor without positives or negatives gives no rows.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                     F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = checkpointed(rows.filter("id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, square, size = rows.agg(F.count("*"), F.max(squares), F.max(F.size("vector"))).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not count or not size:
        return df.sparkSession.createDataFrame([], result)
    if square >= EXACT:
        raise ValueError("vectors are too long for exact scores: their squares must add up to less than 2^53")
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))
    # Of equal vectors with one label, only the first few ids can ever be among the best.
    alike = Window.partitionBy("label", "vector").orderBy("id")
    kept = rows.withColumn("place", F.row_number().over(alike)).filter(F.col("place") <= max(positives, negatives) + 1)
    candidates = Candidates(checkpointed(kept.select("id", "label", "vector")), float(np.sqrt(square)), count)

    anchors = checkpointed(rows.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"))
    everything = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    near = candidates.best(anchors.select(F.col("id").alias("request"), "id", "label", "vector").withColumns(everything), positives, True)
    near = near.select(F.col("request").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Positives of equal score share a window of scores, and a negative score has none.
    windows = checkpointed(near.filter("positive_score >= 0").select("anchor_id", "positive_score").distinct().withColumn("request", F.monotonically_increasing_id()))
    asked = windows.join(anchors, windows.anchor_id == anchors.id).select(
        "request", "id", "label", "vector", F.expr(f"(positive_score * {least_percent} + 99) div 100").cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"))
    hard = candidates.best(asked, negatives, False).select("request", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(windows, ["anchor_id", "positive_score"]).join(hard, "request").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
