"""Near-duplicate texts: an exact Jaccard join of word n-gram sets.

Equal sets are joined as one.  Similar sets must share a gram among their first
few in any order common to all; with rare grams first, almost only true near
duplicates do.  The sets that share such a gram are put into a prefix tree and
each set walks the tree once: overlaps along shared paths are counted once, and
subtrees whose remaining lengths cannot reach the threshold are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.llm.columns import read_table
from roster_analytics.llm.components import connected_components
from roster_analytics.llm.word_hashes import WordHasher, mix, shingle_hashes
from roster_analytics.session import ensure_checkpoint_dir

#: Sets that one task joins at a time; a larger group is cut into blocks and every two blocks are joined.
GROUP_SETS = 2000
#: Sets that chains of shared grams connect are joined as one group, each sent once, if one task can join them;
#: in larger clusters each gram's sets are a group of their own.
CLUSTER_SETS = 2000


def gram_sets(column: pa.Array, hasher: WordHasher, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text: its number, and the distinct hashes of its grams (all of its words if they are fewer than ``size``)."""
    for first, last, words, places in hasher.slices(column):
        texts = last - first
        sizes = np.bincount(places, minlength=texts)
        grams = shingle_hashes(words, size)
        starts = places[:len(grams)]
        whole = starts == places[size - 1:] if len(grams) else np.zeros(0, bool)
        grams, starts = grams[whole], starts[whole]
        short = np.flatnonzero((sizes > 0) & (sizes < size))
        ends = np.cumsum(sizes)
        few = [shingle_hashes(words[ends[k] - sizes[k]:ends[k]], int(sizes[k])) for k in short]
        grams, starts = np.concatenate([grams, *few]), np.concatenate([starts, short])
        order = np.lexsort((grams, starts))
        grams, starts = grams[order], starts[order]
        fresh = np.ones(len(grams), bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (starts[1:] != starts[:-1])
        grams, starts = grams[fresh], starts[fresh]
        yield first, grams, np.concatenate(([0], np.cumsum(np.bincount(starts, minlength=texts))))


def set_names(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set; equal sets have equal ones, and an empty set has 0."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams))))
    sizes = np.diff(bounds)
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def map_sets(df: DataFrame, text: str, size: int, schema: str, rows) -> DataFrame:
    """``df`` (a long ``id`` and the text) through ``rows(ids, names, grams, bounds)``, which returns the columns of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            ids = batch.column("id")
            for first, grams, bounds in gram_sets(batch.column(text), hasher, size):
                part = ids.slice(first, len(bounds) - 1)
                columns = rows(part, set_names(grams, bounds), grams, bounds)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [field.split()[0] for field in schema.split(", ")]
    return df.select("id", text).mapInArrow(run, schema)


def needed_overlap(a: int, b: int, threshold: float) -> int:
    """Common grams that two sets of these sizes need, from 100 * common >= 100 * threshold * union."""
    share = round(100 * threshold)
    return -(-share * (a + b) // (100 + share))


class PrefixTree:
    """Sets of numbers, each stored as its ascending sequence along a path."""

    def __init__(self, threshold: float, same: list[int]):
        self.threshold = threshold
        self.same = same
        # Per node: numbers on the way to it, children by first number, smallest and largest set below,
        # one set below, whether all sets below are known to be connected, and the set that ends here.
        self.root = [np.zeros(0, np.int64), {}, math.inf, 0, None, True, None]

    def find(self, k: int) -> int:
        while self.same[k] != k:
            self.same[k] = k = self.same[self.same[k]]
        return k

    def link(self, k: int, sequence: np.ndarray, held: np.ndarray) -> list[int]:
        """Connect set ``k`` to one similar set of every component in the tree; ``held`` marks its numbers."""
        found, size = [], len(sequence)
        todo = [(self.root, 0, 0)]
        while todo:
            node, depth, common = todo.pop()
            label, children, smallest, largest, below, connected, ends = node
            if below is None or connected and self.find(below) == self.find(k):
                continue
            depth += len(label)
            common += int(np.count_nonzero(held[label]))
            if common + min(largest - depth, size - common) < needed_overlap(size, smallest, self.threshold):
                continue
            if ends is not None and common >= needed_overlap(size, depth, self.threshold) and self.find(ends) != self.find(k):
                found.append(ends)
                self.same[self.find(ends)] = self.find(k)
            todo += [(child, depth, common) for child in children.values()]
        return found

    def add(self, k: int, sequence: np.ndarray) -> None:
        node, rest = self.root, sequence
        while True:
            label = node[0]
            n = min(len(label), len(rest))
            differ = np.flatnonzero(label[:n] != rest[:n])
            shared = int(differ[0]) if len(differ) else n
            if shared < len(label):  # part of the way is shared: put a node there
                node[1], node[0] = {int(label[shared]): [label[shared:], *node[1:]]}, label[:shared]
                node[6] = None
            rest = rest[shared:]
            if node[4] is not None and self.find(node[4]) != self.find(k):
                node[5] = False
            node[2], node[3], node[4] = min(node[2], len(sequence)), max(node[3], len(sequence)), k
            if not len(rest):
                node[6] = k
                return
            if int(rest[0]) not in node[1]:
                node[1][int(rest[0])] = [rest, {}, len(sequence), len(sequence), k, True, k]
                return
            node = node[1][int(rest[0])]


def similar_pairs(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which chains of similar pairs connect; sets must differ."""
    if not sets:
        return []
    grams, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(grams), np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(len(grams))  # common grams first: long shared paths
    ends = np.cumsum([len(s) for s in sets])
    sequences = [np.sort(order[part]) for part in np.split(numbers.ravel(), ends[:-1])]
    tree, pairs = PrefixTree(threshold, list(range(len(sets)))), []
    held = np.zeros(len(grams), bool)
    for k, sequence in enumerate(sequences):
        held[sequence] = True
        pairs += [(k, other) for other in tree.link(k, sequence, held)]
        held[sequence] = False
        tree.add(k, sequence)
    return pairs


def join_group(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
        column = table.column("grams").combine_chunks()
        sets = [column[int(k)].values.to_numpy() for k in first]
        pairs = np.array(similar_pairs(sets, threshold), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return run


def similar_groups(df: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Rows (``id``, ``n_shingles``, ``component_id``), one per row of ``df``.

    Two texts are linked when the Jaccard similarity of their sets of word
    ``size``-grams (lower-case A-Z) is at least ``threshold``, a whole percentage.  ``component_id`` is
    the smallest id that links reach.  A text of fewer words is one gram; texts
    without words, null included, are linked with nothing.  Ids are integers;
    rows with a null id take no part and have a null component.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    share = round(100 * threshold)
    # Grams with these hashes come first in the common order and have their frequency counted.  They are
    # two thirds more than a set has to look up, so few sets run short of them.
    one_in = max(1, 60 // max(1, 100 - share))
    texts = df.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))

    def summary(ids, names, grams, bounds):
        counted = np.concatenate(([0], np.cumsum(grams.view(np.int64) % one_in == 0)))
        return [ids, signed(names), pa.array(np.diff(bounds)), pa.array(counted[bounds[1:]] - counted[bounds[:-1]])]

    sets = map_sets(texts, "text", size, "id bigint, name bigint, n bigint, counted bigint", summary).checkpoint()

    def leading_grams(ids, names, grams, bounds):
        # The counted grams, or all where they are too few to hold the first ones of the common order.
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(len(sizes)), sizes)
        counted = grams.view(np.int64) % one_in == 0
        enough = np.bincount(text[counted], minlength=len(sizes)) >= sizes - (share * sizes + 99) // 100 + 1
        kept = counted | ~enough[text]
        return [signed(names[text[kept]]), signed(grams[kept])]

    grams = map_sets(texts.where("id is not null"), "text", size, "name bigint, gram bigint", leading_grams)
    shared = grams.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    # Grams of one text only come first in the common order; they link nothing and only take up places.
    frequent = grams.join(shared, "gram").groupBy("name").agg(F.sort_array(F.collect_set(F.struct(
        F.expr(f"int(pmod(gram, {one_in}) <> 0)").alias("late"), "texts", "gram"))).alias("grams"))
    members = sets.where("id is not null and n > 0").groupBy("name").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("counted").alias("counted"))
    postings = (frequent.join(members, "name")
                .withColumns({"early": F.filter("grams", lambda g: g["late"] == 0), "late": F.filter("grams", lambda g: g["late"] == 1)})
                .withColumn("left", F.expr(f"n - (({share} * n + 99) div 100) + 1 - (counted - size(early))"))
                .withColumn("left_late", F.expr("left - size(early) - (n - counted - size(late))"))
                .select("id", "name", "n", F.explode(F.expr("""
                    concat(slice(early, 1, int(greatest(left, 0))), slice(late, 1, int(greatest(left_late, 0))))""")).alias("gram"))
                .select("id", "name", "n", "gram.gram"))
    # Similar sets are of similar size: where the sizes of a gram's sets leap, its group falls into parts.
    by_size = Window.partitionBy("gram").orderBy("n")
    leap = F.expr(f"int(100 * smaller < {share} * n)")
    postings = (postings.withColumn("smaller", F.lag("n").over(by_size)).withColumn("part", F.sum(F.coalesce(leap, F.lit(0))).over(by_size))
                .select("id", "name", F.xxhash64("gram", "part").alias("gram")).checkpoint())
    # Groups with the same members say the same; one of them is enough.
    groups = (postings.groupBy("gram").agg(F.count("*").alias("sets"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
              .where("sets > 1").groupBy("sets", "members").agg(F.min("gram").alias("gram")).select("gram", "sets"))
    candidates = postings.join(groups, "gram").checkpoint()
    chains = connected_components(candidates.join(candidates.groupBy("gram").agg(F.min("id").alias("b")), "gram").select(F.col("id").alias("a"), "b"))
    clusters = chains.groupBy("component").agg(F.count("*").alias("cluster_sets"))
    in_cluster = F.expr(f"cluster_sets <= {CLUSTER_SETS}")
    grouped = (candidates.join(chains.withColumnRenamed("node", "id"), "id").join(clusters, "component")
               .select("id", "name", in_cluster.alias("whole"), F.when(in_cluster, F.col("component")).otherwise(F.col("gram")).alias("group"),
                       F.when(in_cluster, F.col("cluster_sets")).otherwise(F.col("sets")).alias("sets")).distinct())

    wanted = candidates.select("id").distinct()
    contents = map_sets(texts.join(wanted, "id", "left_semi"), "text", size, "name bigint, grams array<bigint>",
                        lambda ids, names, grams, bounds: [signed(names), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), signed(grams))])
    # Every set of a group of several blocks goes to each pair of blocks that its own is part of.
    blocks = F.expr(f"ceil(sets / {GROUP_SETS})").cast("int")
    dealt = (grouped.withColumn("blocks", blocks).withColumn("own", F.pmod(F.hash("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .selectExpr("whole", "group", "id", "name", "least(own, other) low", "greatest(own, other) high"))
    links = (dealt.join(contents, "name").select("whole", "group", "low", "high", "id", "grams").groupBy("whole", "group", "low", "high")
             .applyInArrow(join_group(threshold), "a bigint, b bigint"))
    components = connected_components(links).withColumnRenamed("node", "first_id")
    return (sets.join(members.selectExpr("name", "id first_id"), "name", "left").join(components, "first_id", "left")
            .selectExpr("id", "n n_shingles", "if(n > 0 and id is not null, coalesce(component, first_id), id) component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 90 % of their three-word grams in common."""
    found = similar_groups(read_table(spark, data_dir, "documents"), size=3, threshold=0.9)
    return found.withColumnRenamed("id", "doc_id")
