"""Approximate nearest neighbours by inner product.

Vectors are lengthened by one component that makes them equally long, so that the
largest inner product belongs to the smallest distance.  Random projections to a
few dimensions keep distances in a known spread: the square of a projected
distance follows a chi-square distribution around that of the true one.  A
kd-tree over the projected vectors hands out neighbours from near to far, each is
verified with its whole vector, and the search stops as soon as a chi-square test
says that a nearer vector would have shown up by then.

The upper part of the kd-tree deals the vectors into cells that fit a task.  Each
query is sent only to cells that the same test does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.columns import read_table
from roster_analytics.operators.ordering import top_k_per_group

NEIGHBOURS = 20
#: Projected dimensions.
DIMENSIONS = 12
#: Chance that a vector nearer than the neighbours found so far passes the test.
CONFIDENCE = 0.9
#: Vectors that the upper tree is fitted on, at most; they also give each query a first bound on its neighbours.
SAMPLE = 10_000
#: Vectors that one task searches at a time, about, and vectors in a leaf of its tree.
BLOCK, LEAF = 8192, 64
#: Leaves whose vectors are verified first; each further step takes twice as many.
STEP = 16
SEED = 7


def chi_square_limit(dimensions: int, confidence: float) -> float:
    """The value that a chi-square variable stays below with this chance (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + NormalDist().inv_cdf(confidence) * math.sqrt(spread)) ** 3


class Projection:
    """Lengthened vectors, their projections, and the test on both."""

    def __init__(self, width: int, longest: float):
        self.longest = longest
        self.directions = np.random.default_rng(SEED).standard_normal((width + 1, DIMENSIONS))
        self.limit = chi_square_limit(DIMENSIONS, CONFIDENCE)

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of vectors to be found: none is longer than ``longest``, and all are lengthened to 1."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        return scaled @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of queries, which are scaled to 1."""
        return vectors / np.linalg.norm(vectors, axis=1)[:, None] @ self.directions[:-1]

    def reach(self, lengths: np.ndarray | float, products: np.ndarray | float) -> np.ndarray | float:
        """Squared projected distance within which vectors with a larger inner product lie, but for a small chance."""
        return self.limit * np.maximum(0, 2 - 2 * products / (lengths * self.longest)) + 1e-9


def split(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Leaves of a kd-tree: row numbers, halved at the median of the widest dimension until at most ``size`` are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
        todo += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return leaves


class Cells:
    """The upper tree: planes that halve a sample again and again, and the box of each cell."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.planes = np.zeros((2 ** depth, 2))
        self.boxes = np.full((2 ** (depth + 1), 2, DIMENSIONS), np.inf) * np.array([-1, 1])[:, None]
        rows = {1: points}
        for node in range(1, 2 ** depth):
            held = rows.pop(node)
            widest = int(np.ptp(held, axis=0).argmax())
            middle = np.median(held[:, widest])
            self.planes[node] = widest, middle
            for side, inside in enumerate((held[:, widest] <= middle, held[:, widest] > middle)):
                child = 2 * node + side
                self.boxes[child] = self.boxes[node]
                self.boxes[child, 1 - side, widest] = middle
                # A side without sample points is split further at planes of its parent.
                rows[child] = held[inside] if inside.any() else held

    def of(self, points: np.ndarray) -> np.ndarray:
        """Cell of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            widest, middle = self.planes[node].T
            node = 2 * node + (points[np.arange(len(points)), widest.astype(np.int64)] > middle)
        return node - 2 ** self.depth

    def near(self, point: np.ndarray, reach: float) -> np.ndarray:
        """Cells that come within a squared distance of a point."""
        return np.flatnonzero(box_distances(self.boxes[2 ** self.depth:], point) <= reach)


def box_distances(boxes: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box (lower corner, upper corner)."""
    return (np.maximum(0, np.maximum(boxes[:, 0] - point, point - boxes[:, 1])) ** 2).sum(axis=1)


class Block:
    """Vectors of one cell in a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        points = projection.rows(vectors)
        leaves = split(points, LEAF)
        order = np.concatenate(leaves)
        self.projection = projection
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        # Half as precise, for the first look at a vector.
        self.rough, self.squares = self.vectors.astype(np.float32), (self.points ** 2).sum(axis=1)
        self.leaf = np.repeat(np.arange(len(leaves)), [len(leaf) for leaf in leaves])
        self.ends = np.cumsum([0] + [len(leaf) for leaf in leaves])
        self.boxes = np.stack([np.minimum.reduceat(self.points, self.ends[:-1]), np.maximum.reduceat(self.points, self.ends[:-1])], axis=1)

    def search(self, own: int, query: np.ndarray, point: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest vectors but ``own``, if these products reach ``least``."""
        away, length, rough = box_distances(self.boxes, point), np.linalg.norm(query), query.astype(np.float32)
        # Rounding must not part equal vectors, so what comes close stays until the end.
        close = 1e-5 * length * self.projection.longest
        places, products = np.zeros(0, np.int64), np.zeros(0, np.float32)
        reach = self.projection.reach(length, least - close)
        order, at, step = np.argsort(away), 0, STEP
        while at < len(order) and away[order[at]] <= reach:
            leaves = np.zeros(len(order), bool)
            leaves[order[at:at + step]] = True
            rows = np.flatnonzero((leaves & (away <= reach))[self.leaf])
            rows = rows[self.squares[rows] - 2 * (self.points.take(rows, axis=0) @ point) <= reach - point @ point]
            rows = rows[self.ids[rows] != own]
            places, products = np.concatenate((places, rows)), np.concatenate((products, self.rough.take(rows, axis=0) @ rough))
            if len(products) > k:
                least = max(least, float(np.partition(products, -k)[-k]))
                kept = products >= least - close
                places, products = places[kept], products[kept]
                reach = self.projection.reach(length, least - close)
            at, step = at + step, 2 * step
        return best_products(self.ids[places], self.vectors[places], query, k)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (``vec_id``, ``vector``) whose vector is neither null nor zero and has only finite components."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    return vectors.where(f"vec_id is not null and {finite}").selectExpr("vec_id", "cast(embedding as array<double>) vector")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query; both tables hold ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (from 1, equal products by ascending ``vec_id``), ``vec_id`` and ``score``, the inner
    product.  A query never finds rows with its own id, and rows with one id count once.  Null and zero vectors, vectors
    with a null or non-finite component, rows without an id, and vectors of another length than most take no part.  About
    ``CONFIDENCE`` of the true neighbours or more are found.
    """
    session = vectors.sparkSession
    found, asked = usable(vectors), usable(queries)
    empty = "query_id bigint, vec_id bigint, score double"
    sizes = (found.groupBy(F.size("vector").alias("width"))
             .agg(F.count("*").alias("n"), F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)")).alias("longest"))
             .orderBy(F.desc("n"), F.desc("width")).first())
    if sizes is None:
        return session.createDataFrame([], empty).selectExpr("query_id", "int(0) rank", "vec_id", "score")
    width = sizes.width
    projection = Projection(width, math.sqrt(sizes.longest) * (1 + 1e-12))
    found, asked = (side.where(F.size("vector") == width) for side in (found, asked))
    sample = found.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    known = matrix(sample.column("vector").combine_chunks(), width)
    depth = min(max(0, math.ceil(math.log2(sizes.n / BLOCK))), int(math.log2(len(known))))
    cells = Cells(projection.rows(known), depth)
    # Cells that hold more than a block, such as many copies of one vector, are dealt into several by hash.
    dealt = found.mapInArrow(lambda batches: place(batches, width, projection, cells), "cell int, vec_id bigint, vector array<double>")
    held = {r.cell: -(-r["count"] // BLOCK) for r in dealt.groupBy("cell").count().collect()}
    blocks = np.array([held.get(cell, 0) for cell in range(2 ** depth)])
    first = np.concatenate(([0], np.cumsum(blocks)))
    starts, counts = (F.array(*map(F.lit, map(int, values))) for values in (first[:-1], np.maximum(blocks, 1)))
    block = F.get(starts, F.col("cell")) + F.pmod(F.xxhash64("vec_id"), F.get(counts, F.col("cell")))
    stored = dealt.select(block.cast("int").alias("block"), F.lit(None).cast("double").alias("least"), "vec_id", "vector")
    sent = asked.mapInArrow(lambda batches: send(batches, width, projection, cells, first, known, k),
                            "block int, least double, vec_id bigint, vector array<double>")
    searched = (stored.union(sent).repartition(max(int(first[-1]), 1), "block").sortWithinPartitions("block", F.asc_nulls_first("least"))
                .mapInArrow(lambda batches: search(batches, width, projection, k), empty))
    compared = asked.mapInArrow(lambda batches: compare(batches, width, sample.column("vec_id").to_numpy(), known, k), empty)
    nearest = searched.union(compared).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (top_k_per_group(nearest, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, name="rank", salt_buckets=1)
            .select("query_id", "rank", "vec_id", "score"))


def best_products(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best vectors, summed from the first component to the last: equal vectors have equal products."""
    products = np.add.accumulate(vectors * query, axis=1)[:, -1] if len(ids) else np.zeros(0)
    best = np.lexsort((ids, -products))[:k]
    return ids[best], products[best]


def place(batches: Iterator[pa.RecordBatch], width: int, projection: Projection, cells: Cells) -> Iterator[pa.RecordBatch]:
    """Vectors with their cell."""
    for batch in batches:
        cell = cells.of(projection.rows(matrix(batch.column("vector"), width)))
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *batch.columns], names=["cell", "vec_id", "vector"])


def send(batches: Iterator[pa.RecordBatch], width: int, projection: Projection, cells: Cells, first: np.ndarray,
         known: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Each query once per block that may hold neighbours, with an inner product that its neighbours reach."""
    for batch in batches:
        queries = matrix(batch.column("vector"), width)
        # One more than ``k``, as the query itself may be in the sample.
        least = np.partition(queries @ known.T, -k - 1, axis=1)[:, -k - 1] if len(known) > k else np.full(len(queries), -np.inf)
        lengths = np.linalg.norm(queries, axis=1)
        least = least - 1e-9 * lengths * projection.longest
        for row, (point, reach) in enumerate(zip(projection.queries(queries), projection.reach(lengths, least))):
            near = cells.near(point, reach)
            blocks = np.concatenate([np.zeros(0, np.int64), *[np.arange(first[cell], first[cell + 1]) for cell in near]])
            one = batch.slice(row, 1).take(pa.array(np.zeros(len(blocks), np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(np.full(len(blocks), least[row])), *one.columns],
                                             names=["block", "least", "vec_id", "vector"])


def compare(batches: Iterator[pa.RecordBatch], width: int, ids: np.ndarray, known: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of the sample for each query, so that the bound they give is always met."""
    for batch in batches:
        queries = matrix(batch.column("vector"), width)
        products, found = queries @ known.T, []
        for own, query, row in zip(batch.column("vec_id").to_numpy(), queries, products):
            row[ids == own] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            places = np.flatnonzero((row >= least - 1e-9 * abs(least)) & (row > -np.inf))
            near, products = best_products(ids[places], known[places], query, k)
            found.append((np.full(len(near), own), near, products))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], names=["query_id", "vec_id", "score"])


def search(batches: Iterator[pa.RecordBatch], width: int, projection: Projection, k: int) -> Iterator[pa.RecordBatch]:
    """Search each block, whose vectors come before its queries."""
    current, ids, vectors, block = None, [], [], None
    for batch in batches:
        numbers, asked = batch.column("block").to_numpy(), batch.column("least").is_valid().to_numpy(zero_copy_only=False)
        own, rows = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width)
        least = batch.column("least").to_numpy(zero_copy_only=False)
        found = []
        for start, end in zip(*(lambda edges: (edges[:-1], edges[1:]))(
                np.concatenate(([0], np.flatnonzero((np.diff(numbers) != 0) | np.diff(asked)) + 1, [len(numbers)])))):
            if numbers[start] != current:
                current, ids, vectors, block = numbers[start], [], [], None
            if not asked[start]:
                ids.append(own[start:end])
                vectors.append(rows[start:end])
                continue
            if not ids:
                continue
            block = block or Block(np.concatenate(ids), np.concatenate(vectors), projection)
            for row, point in zip(range(start, end), projection.queries(rows[start:end])):
                near, products = block.search(own[row], rows[row], point, least[row], k)
                found.append((np.full(len(near), own[row]), near, products))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], names=["query_id", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
