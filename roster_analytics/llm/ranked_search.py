"""Ranked lexical search: the documents that match each query text best.

A document's score for a query sums the impacts of the terms they share; rare
terms, terms that a document repeats and short documents weigh more.  Impacts
form a grid of terms and documents, stored as a K2-treap: a quadtree of the
cells that are not empty, each with the greatest impact inside it.  The terms of
a query are rows of the grid.  Their paths descend together over ranges of
documents, the most promising range first, and stop when no range left can reach
the documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from roster_analytics.llm.columns import read_table
from roster_analytics.llm.word_hashes import WordHasher
from roster_analytics.operators.ordering import top_k_per_group
from roster_analytics.session import ensure_checkpoint_dir

#: Characters of query texts searched for in one pass over the documents; more queries take more passes.
QUERY_CHARACTERS = 20_000_000
#: Grid cells in one treap, about.  A task searches its documents in blocks of that size.
BLOCK_CELLS = 500_000
#: Document ranges that descend one level at a time.
RANGES = 256
DOCUMENTS = 50


class TermHasher(WordHasher):
    """Splits texts at every ASCII character that is neither letter nor digit, ignores the case of A-Z, and hashes the terms."""

    def __init__(self):
        super().__init__(lower=True)
        self.space = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class K2Treap:
    """A sparse grid of impacts as a quadtree; node 0 stands for an empty cell and node 1 for the whole grid."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(), columns.max())).bit_length()
        codes = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            codes |= ((rows >> bit & 1) << 2 * bit + 1) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(codes)
        cells, best = codes[order], impacts[order]
        # From single cells up to the whole grid: greatest impact, the quarters that are not empty, and the first of them.
        levels = [(best, np.zeros(len(cells), np.uint8), np.zeros(len(cells), np.int64))]
        for _ in range(self.height):
            starts = np.flatnonzero(np.diff(cells >> 2, prepend=-1))
            quarters = np.bitwise_or.reduceat((1 << (cells & 3)).astype(np.uint8), starts)
            cells, best = cells[starts] >> 2, np.maximum.reduceat(best, starts)
            levels.append((best, quarters, starts))
        levels.reverse()
        ends = 1 + np.cumsum([len(best) for best, _, _ in levels])
        self.best = np.concatenate([np.zeros(1, np.int64), *[best for best, _, _ in levels]])
        self.quarters = np.concatenate([np.zeros(1, np.uint8), *[quarters for _, quarters, _ in levels]])
        self.first = np.concatenate([np.zeros(1, np.int64), *[first + end for (_, _, first), end in zip(levels, ends)]]).astype(np.int32)

    #: How many of the quarters before a given one are not empty, by quarters and quarter.
    BEFORE = np.array([[(q & (1 << k) - 1).bit_count() for k in range(4)] for q in range(16)], np.int32)

    def below(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each node, 0 where it is empty."""
        held = self.quarters[nodes]
        return np.where(held >> quarter & 1, self.first[nodes] + self.BEFORE[held, quarter], 0)

    def search(self, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns whose impacts in ``rows`` have the ``k`` greatest sums above 0, all ties included, and these sums."""
        nodes, level, column = np.ones((1, len(rows)), np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = self.best[nodes].sum(axis=1)
        columns, sums, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while len(bound):
            order = np.argpartition(-bound, RANGES)[:RANGES] if len(bound) > RANGES else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[order] = False
            done = order[level[order] == self.height]
            if len(done):
                columns, sums = np.concatenate((columns, column[done])), np.concatenate((sums, bound[done]))
                if len(sums) > k:
                    least = max(least, int(np.partition(sums, -k)[-k]))
                    columns, sums = columns[sums >= least], sums[sums >= least]
            order = order[level[order] < self.height]
            half = (rows >> (self.height - 1 - level[order])[:, None] & 1) << 1
            parts = [(self.below(nodes[order], half + side), column[order] * 2 + side) for side in (0, 1)]
            nodes = np.concatenate([nodes[rest], *[below for below, _ in parts]])
            column = np.concatenate([column[rest], *[at for _, at in parts]])
            bound = np.concatenate([bound[rest], *[self.best[below].sum(axis=1) for below, _ in parts]])
            level = np.concatenate([level[rest], level[order] + 1, level[order] + 1])
            kept = bound >= least
            nodes, column, bound, level = nodes[kept], column[kept], bound[kept], level[kept]
        return columns, sums


def query_terms(queries: list[tuple]) -> tuple[np.ndarray, dict]:
    """All terms of the queries (hashes in order), and the row numbers of each query's terms by its id."""
    hasher, found = TermHasher(), {}
    texts = pa.array([text for _, text in queries], pa.string())
    for first, last, terms, places in hasher.slices(texts):
        for k in range(first, last):
            found.setdefault(queries[k][0], []).append(terms[places == k - first])
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *[t for parts in found.values() for t in parts]]))
    return terms, {k: np.unique(np.searchsorted(terms, np.concatenate(parts))) for k, parts in found.items()}


def count_terms(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document: its id, number of terms ``n``, and packed row numbers (``rows``) and counts (``times``) of those in ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TermHasher()
        for batch in batches:
            for first, last, found, places in hasher.slices(batch.column("text")):
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                known = terms[at] == found
                cells, times = np.unique(places[known] * len(terms) + at[known], return_counts=True)
                ends = np.searchsorted(cells, np.arange(last - first + 1) * len(terms)).astype(np.int32) * 4
                packed = lambda values: pa.Array.from_buffers(pa.binary(), last - first, [
                    None, pa.py_buffer(ends), pa.py_buffer(values.astype(np.int32))])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first), pa.array(np.bincount(places, minlength=last - first)),
                    packed(cells % len(terms)), packed(times)], names=["doc_id", "n", "rows", "times"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("n", T.LongType()),
                           T.StructField("rows", T.BinaryType()), T.StructField("times", T.BinaryType())])
    return documents.select("doc_id", "text").mapInArrow(count, schema)


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit integers packed in a binary column, and how many each row holds."""
    values = np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)
    return values, pa.compute.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 4


def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    held = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(unpack(batch.column("rows"))[0], minlength=len(held))
        found[:len(held)] += held
        held = found
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], names=["row", "df"])


def search_block(counted: pa.Table, weights: np.ndarray, n_documents: int, n_terms: int, queries: list[np.ndarray],
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of each query with the places and scores of its best documents in a block."""
    rows, sizes = unpack(counted.column("rows").combine_chunks())
    times, _ = unpack(counted.column("times").combine_chunks())
    lengths = counted.column("n").to_numpy()
    places = np.repeat(np.arange(len(sizes)), sizes)
    length = 100 - 50 + 50 * lengths * n_documents // max(n_terms, 1)
    impacts = weights[rows] * (1_000_000_000 * times // (1000 * times + 20 * length[places]))
    rows, places, impacts = rows[impacts > 0], places[impacts > 0], impacts[impacts > 0]
    if not len(impacts):
        return
    # Documents with the same strongest term stand side by side, so that ranges of them differ more in what they can reach.
    strongest = np.zeros(len(sizes), np.int64)
    by_impact = np.argsort(impacts, kind="stable")
    strongest[places[by_impact]] = rows[by_impact]
    order = np.argsort(strongest, kind="stable")
    column = np.empty(len(order), np.int64)
    column[order] = np.arange(len(order))
    treap = K2Treap(rows, column[places], impacts)
    for number, query in enumerate(queries):
        found, scores = treap.search(query, k) if len(query) else (query, query)
        yield number, order[found], scores


def search_part(documents: DataFrame, queries: list[tuple], id_type: T.DataType, k: int) -> DataFrame:
    """The best documents of each block of documents for queries (id, text) that the driver holds."""
    session = documents.sparkSession
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("score", T.LongType())])
    terms, rows_of = query_terms(queries)
    if not len(terms):
        return session.createDataFrame([], schema)
    counted = count_terms(documents, terms).checkpoint()
    n_documents, n_terms, cells = counted.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)", "coalesce(sum(length(rows)), 0) div 4").first()
    weights = np.full(len(terms), math.floor(1000 * math.log(2 * n_documents + 2)), np.int64)
    for row in counted.mapInArrow(holders, "row bigint, df bigint").groupBy("row").agg(F.sum("df").alias("df")).collect():
        weights[row.row] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * row.df + 1)))
    ids, arrow_type = list(rows_of), to_arrow_type(id_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = pa.Table.from_batches(held)
            doc_ids = block.column("doc_id").combine_chunks()
            for number, places, scores in search_block(block, weights, n_documents, n_terms, list(rows_of.values()), k):
                found = pa.table({"doc_id": doc_ids.take(pa.array(places)), "score": scores})
                found = found.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, k).combine_chunks()
                for part in found.to_batches():
                    yield pa.RecordBatch.from_arrays([pa.array([ids[number]] * len(part), arrow_type), *part.columns], names=schema.names)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("rows").nbytes // 4
            if size >= BLOCK_CELLS:
                yield from results(held)
                held, size = [], 0
        if held:
            yield from results(held)

    # Small partitions are searched together: each block returns up to ``k`` documents a query.
    tasks = max(cells // BLOCK_CELLS, session.sparkContext.defaultParallelism)
    return counted.coalesce(tasks).mapInArrow(search, schema)


def search_documents(documents: DataFrame, queries: DataFrame, k: int = DOCUMENTS) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) with the highest scores above 0 for each query (``item_id, text``).

    Returns ``item_id``, ``rank`` (from 1, equal scores by ascending ``doc_id``), ``doc_id`` and ``score``.  Null and
    empty texts have no terms.  Queries with equal ids are one query of all their terms, each counted once; every row of
    the documents is a document of its own.  Terms are told apart by 64-bit hashes.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    queries = queries.select("item_id", "text")
    parts = int(queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // QUERY_CHARACTERS + 1
    found = None
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        result = search_part(documents, [tuple(r) for r in rows], queries.schema["item_id"].dataType, k)
        found = result if found is None else found.union(result)
    return (top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k, name="rank")
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
