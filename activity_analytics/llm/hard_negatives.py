"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

A row is near to an anchor when the inner product of their vectors, its score, is high. An
anchor's positives are its best rows of the same label. A hard negative has another label and a
score just below a positive's, but not so near that its label is likely wrong.

1. A tree is fitted on a bounded sample (``SAMPLE`` rows). Each inner node has several split points
   and sends a row to the nearest. Then every row of the table is placed, and each node stores how
   far all rows below each of its points are from every other point, and from the origin.
2. A window of scores is a ring of distances around the anchor. A branch whose stored
   distances do not meet the ring holds no such row and is left out.
3. Leaves are cut into blocks of about ``BLOCK_ROWS`` rows. The anchors that reach a block are
   scored against all of its rows, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import staged

# Rows that the tree's split points are chosen from.
SAMPLE = 4096
# Branches of a node.
FANOUT = 8
# Rows a leaf should have, and rows of a leaf that one task scores.
BLOCK_ROWS = 4096
# Anchors scored against a block at once.
ANCHORS_AT_ONCE = 256
# Scaled vectors of this length or more have inner products that may not fit 64 bits.
LONGEST_VECTOR = 2.0 ** 31
_NONE = np.iinfo(np.int64).min


@dataclass
class Rows:
    """Ids, labels and vectors (one per line), ascending by id."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def read(batch: pa.RecordBatch | pa.Table) -> Rows:
        vectors = batch.column("vector").to_pylist()
        whole = np.frombuffer(b"".join(vectors), np.int32)
        return Rows(batch.column("id").to_numpy(), batch.column("label").to_numpy(), whole.reshape(len(vectors), -1))

    def part(self, which: np.ndarray | slice) -> Rows:
        return Rows(self.ids[which], self.labels[which], self.vectors[which])

    def scores(self, others: Rows) -> np.ndarray:
        """Exact inner products with every row of ``others``."""
        a, b = (r.vectors.astype(np.float64) for r in (self, others))
        longest = [np.sqrt((x * x).sum(axis=1).max(initial=0)) for x in (a, b)]
        if longest[0] * longest[1] < 2.0 ** 52:
            return (a @ b.T).astype(np.int64)
        return self.vectors.astype(np.int64) @ others.vectors.astype(np.int64).T


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line the places and scores of the ``count`` best allowed entries; the first of equal ones comes first."""
    left = np.where(allowed, scores, _NONE)
    line = np.arange(len(left))
    places, found = np.zeros((len(left), count), np.int64), np.full((len(left), count), _NONE)
    for k in range(count if left.shape[1] else 0):
        places[:, k] = left.argmax(axis=1)
        found[:, k] = left[line, places[:, k]]
        left[line, places[:, k]] = _NONE
    return places, found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T), 0))


@dataclass
class Node:
    """A leaf, or split points with a branch for each.

    ``near[i, j]`` and ``far[i, j]`` bound the distances from point ``i`` to the rows of
    branch ``j``; the last ``i`` is the origin.
    """
    number: int
    points: np.ndarray | None = None
    branches: list[Node] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None

    def place(self, vectors: np.ndarray, which: np.ndarray) -> Iterator[tuple[Node, np.ndarray, np.ndarray, np.ndarray]]:
        """For each inner node that lines ``which`` pass: the node, the lines, their branches and distances to its points.

        A leaf gives itself, its lines and two empty arrays.
        """
        if self.points is None:
            yield self, which, which[:0], which[:0]
            return
        distances = _distances(vectors[which], self.points)
        branch = distances[:, :-1].argmin(axis=1)
        yield self, which, branch, distances
        for j, child in enumerate(self.branches):
            if (branch == j).any():
                yield from child.place(vectors, which[branch == j])

    def reached(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, which: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(leaf, lines)`` for every leaf that may hold a row with a score in one of a line's windows.

        ``low`` and ``high`` have a column per window; a window without scores has ``low > high``.
        """
        if self.points is None:
            yield self.number, which
            return
        distance = _distances(vectors[which], self.points)
        own = distance[:, -1:] ** 2
        for j, child in enumerate(self.branches):
            if self.near[0, j] > self.far[0, j]:
                continue
            # A score s and a length x put a row at the squared distance own + x * x - 2 * s.
            inner = np.sqrt(np.maximum(own + self.near[-1, j] ** 2 - 2 * high[which], 0))
            outer = own + self.far[-1, j] ** 2 - 2 * low[which]
            slack = 1e-6 * (1 + distance.max(axis=1, keepdims=True) + self.far[-1, j])
            open_ = (low[which] <= high[which]) & (outer >= -slack ** 2)
            outer = np.sqrt(np.maximum(outer, 0))
            for i in range(len(self.points)):
                d = distance[:, i:i + 1]
                open_ &= (self.near[i, j] <= d + outer + slack) & (self.far[i, j] >= np.maximum(d - outer, inner - d) - slack)
            if open_.any():
                yield from child.reached(vectors, low, high, which[open_.any(axis=1)])


def fit_tree(sample: np.ndarray, rows: int) -> list[Node]:
    """The nodes of a tree for ``rows`` rows like those in ``sample``; the first is the root."""
    nodes: list[Node] = []

    def grow(vectors: np.ndarray) -> Node:
        node = Node(len(nodes))
        nodes.append(node)
        if len(vectors) * rows <= BLOCK_ROWS * len(sample) or len(vectors) < 2 * FANOUT:
            return node
        chosen = [0]
        nearest = _distances(vectors, vectors[:1])[:, 0]
        while len(chosen) < FANOUT and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(vectors, vectors[chosen[-1:]])[:, 0])
        if len(chosen) > 1:
            node.points = np.concatenate([vectors[chosen], np.zeros((1, vectors.shape[1]), vectors.dtype)])
            branch = _distances(vectors, vectors[chosen]).argmin(axis=1)
            node.branches = [grow(vectors[branch == j]) for j in range(len(chosen))]
        return node

    grow(sample)
    return nodes


def _measure(rows: DataFrame, nodes: list[Node]) -> dict[int, int]:
    """Set the distance ranges of all nodes from all rows; returns the number of rows per leaf."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            vectors = Rows.read(batch).vectors
            for node, which, branch, distances in nodes[0].place(vectors, np.arange(len(vectors))):
                if node.points is None:
                    found.append((node.number, 0, len(which), None, None))
                for j in np.unique(branch).tolist():
                    part = distances[branch == j]
                    found.append((node.number, j, 0, part.min(axis=0).tolist(), part.max(axis=0).tolist()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()))
            names = ["node", "branch", "n", "near", "far"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, types)], names=names)

    ranged = rows.select("id", "label", "vector").mapInArrow(
        ranges, "node long, branch long, n long, near array<double>, far array<double>")
    points = range(FANOUT + 1)
    summary = ranged.groupBy("node", "branch").agg(
        F.sum("n").alias("n"), F.array(*(F.min(F.get("near", F.lit(i))) for i in points)).alias("near"),
        F.array(*(F.max(F.get("far", F.lit(i))) for i in points)).alias("far"))
    for node in nodes:
        if node.points is not None:
            shape = (len(node.points), len(node.branches))
            node.near, node.far = np.full(shape, np.inf), np.full(shape, -np.inf)
    counts = {}
    # As many rows as the tree has branches.
    for number, branch, n, near, far in summary.collect():
        node = nodes[number]
        if node.points is None:
            counts[number] = n
        else:
            node.near[:, branch], node.far[:, branch] = near[:len(node.points)], far[:len(node.points)]
    return counts


class Search:
    """Scores anchors against the blocks that the tree leaves for them.

    ``windows(anchors, extra)`` gives the score windows (low, high) of each anchor, and ``allowed(anchors, rows)``
    which pairs may be returned. Per window the ``count`` best rows of each block are returned.
    """

    def __init__(self, blocks: DataFrame, nodes: list[Node], first_block: dict[int, tuple[int, int]], sample: Rows):
        self.blocks = blocks
        self.shared = blocks.sparkSession.sparkContext.broadcast((nodes, first_block, sample))

    def best(self, anchors: DataFrame, windows: Callable, allowed: Callable, count: int) -> DataFrame:
        """``id, window, partner, score`` for ``anchors(id, label, vector, scores)``, best of each block."""
        shared = self.shared

        def pick(part: Rows, low: np.ndarray, high: np.ndarray, rows: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            scores, fits = part.scores(rows), allowed(part, rows)
            for w in range(low.shape[1]):
                yield _best(scores, fits & (scores >= low[:, w:w + 1]) & (scores <= high[:, w:w + 1]), count)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nodes, first_block, sample = shared.value
            for batch in batches:
                for start in range(0, len(batch), ANCHORS_AT_ONCE):
                    given = batch.slice(start, ANCHORS_AT_ONCE)
                    part = Rows.read(given)
                    low, high = windows(given.column("scores").to_pylist())
                    # Enough good rows in the sample raise the lower end of a window.
                    known = np.stack([found[:, -1] for _, found in pick(part, low, high, sample)], axis=1)
                    low = np.maximum(low, known)
                    for leaf, which in nodes[0].reached(part.vectors, low.astype(float), high.astype(float), np.arange(len(given))):
                        first, blocks = first_block.get(leaf, (0, 0))
                        lines = pa.array(np.repeat(which, blocks))
                        yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(first, first + blocks), len(which))),
                                                          *(c.take(lines) for c in given.columns)],
                                                         names=["block", *given.schema.names])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, number, rows = [], None, None
            for batch in batches:
                block, anchor = batch.column("block").to_numpy(), batch.column("anchor").to_numpy(zero_copy_only=False)
                edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(anchor.astype(np.int8)) != 0)) + 1
                for a, b in zip([0, *edges], [*edges, len(batch)]):
                    if a == b:
                        continue
                    if not anchor[a]:
                        held = [*(held if number == block[a] else []), batch.slice(a, b - a)]
                        number, rows = block[a], None
                    elif number == block[a]:
                        rows = rows or Rows.read(pa.Table.from_batches(held))
                        for start in range(a, b, ANCHORS_AT_ONCE):
                            given = batch.slice(start, min(b - start, ANCHORS_AT_ONCE))
                            part = Rows.read(given)
                            for w, (places, found) in enumerate(pick(part, *windows(given.column("scores").to_pylist()), rows)):
                                line, k = np.nonzero(found != _NONE)
                                yield pa.RecordBatch.from_arrays(
                                    [pa.array(part.ids[line]), pa.array(np.full(len(line), w, np.int32)),
                                     pa.array(rows.ids[places[line, k]]), pa.array(found[line, k])],
                                    names=["id", "window", "partner", "score"])

        columns = ["id", "label", "vector", "scores"]
        routed = anchors.select(columns).mapInArrow(route, "block long, id long, label long, vector binary, scores array<long>")
        rows = self.blocks.select("block", *columns[:3], F.lit(None).cast("array<long>").alias("scores"), F.lit(False).alias("anchor"))
        together = (rows.unionByName(routed.withColumn("anchor", F.lit(True)))
                    .repartition("block").sortWithinPartitions("block", "anchor", "id"))
        found = together.mapInArrow(score, "id long, window int, partner long, score long")
        order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "partner")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """``id, label, is_anchor, vector`` of the usable rows; vectors as 32-bit integers, filled up with zeros to equal length."""
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & (F.size("values") > 0) & ~F.exists(
        "values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(usable)
    longest = rows.agg(F.max(F.size("values"))).first()[0] or 1

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((len(batch), longest))
            sizes = batch.column(3).value_lengths().to_numpy()
            out[np.arange(longest) < sizes[:, None]] = np.floor(batch.column(3).flatten().to_numpy() * scale)
            fits = pa.array((out * out).sum(axis=1) < LONGEST_VECTOR ** 2)
            whole = np.where(np.abs(out) < LONGEST_VECTOR, out, 0).astype(np.int32)
            packed = pa.array([v.tobytes() for v in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([c.filter(fits) for c in (*batch.columns[:3], packed)],
                                             names=["id", "label", "is_anchor", "vector"])

    return rows.select("id", "label", "is_anchor", "values").mapInArrow(
        scaled, "id long, label long, is_anchor boolean, vector binary")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the ``positives`` best positives of every anchor.

    ``anchors`` is a condition on ``vectors``. Vectors are scored by the inner product of their components
    times ``scale``, rounded down. A negative's score lies between ``least_percent`` and ``most_percent`` percent of
    its positive's. Higher scores come first, equal ones by smaller id. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows without an id, label or vector, with a component that is null, NaN or infinite, or longer than
    ``LONGEST_VECTOR`` after scaling take no part. Of rows that repeat an id, the first by label and vector counts.
    Shorter vectors are filled up with zeros. Other columns of ``vectors`` are not read.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.coalesce(anchors, F.lit(False)).alias("is_anchor"), F.col(vector_col).cast("array<double>").alias("values"))
    rows = staged(_scaled(given, scale).groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r"))
                  .select("id", "r.*"), "vectors")
    total = rows.count()
    chosen = rows.select("id", "label", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow().sort_by("id")
    sample = Rows.read(chosen) if total else Rows(*np.zeros((2, 0), np.int64), np.zeros((0, 1), np.int32))
    nodes = fit_tree(sample.vectors[np.random.Generator(np.random.PCG64(7)).permutation(len(sample.ids))], total)
    first_block, blocks = {}, 0
    for leaf, n in sorted(_measure(rows, nodes).items()):
        first_block[leaf] = (blocks, -(-n // BLOCK_ROWS))
        blocks += first_block[leaf][1]
    context = rows.sparkSession.sparkContext
    layout = context.broadcast((nodes[0], first_block))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, starts = layout.value
        for batch in batches:
            part, block = Rows.read(batch), np.zeros(len(batch), np.int64)
            for node, which, _, _ in root.place(part.vectors, np.arange(len(batch))):
                if node.points is None:
                    first, count = starts[node.number]
                    block[which] = first + batch.column("spread").to_numpy()[which] % count
            yield pa.RecordBatch.from_arrays([pa.array(block), *batch.columns[:3]], names=["block", "id", "label", "vector"])

    spread = rows.select("id", "label", "vector", F.xxhash64("id").alias("spread"))
    search = Search(spread.mapInArrow(placed, "block long, id long, label long, vector binary"), nodes, first_block, sample)

    def every_score(scores: list) -> tuple[np.ndarray, np.ndarray]:
        return np.full((len(scores), 1), _NONE + 1), np.full((len(scores), 1), np.iinfo(np.int64).max)

    def below_positives(scores: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        # A positive that the anchor lacks, or one with a score below zero, has an empty window.
        best = np.array([[*s, *[-1] * (positives - len(s))] for s in scores], object).reshape(len(scores), positives)
        return (-(-least_percent * best // 100)).astype(np.int64), (most_percent * best // 100).astype(np.int64)

    queries = rows.where("is_anchor").select("id", "label", "vector")
    found = staged(search.best(queries.withColumn("scores", F.array().cast("array<long>")), every_score,
                               lambda a, r: (a.labels[:, None] == r.labels) & (a.ids[:, None] != r.ids), positives), "positives")
    listed = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("best")) \
        .select("id", F.col("best.score").alias("scores"))
    negative = search.best(queries.join(listed, "id"), below_positives, lambda a, r: a.labels[:, None] != r.labels, negatives)
    positive = found.select("id", (F.col("rank") - 1).alias("window"), F.col("partner").alias("positive_id"),
                            F.col("score").alias("positive_score"))
    return negative.join(positive, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("partner").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
