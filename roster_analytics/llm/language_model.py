"""N-gram language model in a log-frequency Bloom filter.

The filter holds each n-gram once per quantised step of its count.  A count is
read back by probing for step after step until one is missing, so a few bits per
n-gram replace the n-gram itself.  The filter grows with the n-grams and is sent
to the tasks in parts; a task holds one part at a time and probes it for many
texts, so smoothed probabilities come from such probes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster_analytics.llm.columns import read_table
from roster_analytics.llm.word_hashes import WordHasher, mix
from roster_analytics.session import ensure_checkpoint_dir

#: Words in the longest n-grams.
ORDER = 2
#: Counts are kept as steps: a step stands for half as many again.
STEP = 1.5
#: Count that each step stands for, 0 for none: the middle of the whole numbers that reach it and not the next.
STEP_COUNTS = np.array([0.0] + [np.sqrt(np.ceil(STEP ** k) * (np.ceil(STEP ** (k + 1)) - 1)) for k in range(100)])
#: Bits per stored entry and probes per entry; about 1 in 100 absent entries seems present.
ENTRY_BITS, PROBES = 10, 4
#: N-grams are dealt by hash into buckets of at most about so many, each with bits of its own.
BUCKET_GRAMS = 2 ** 17
#: Buckets are sent to the tasks in parts of about so many bytes.
PART_BYTES = 2 ** 26
#: Tokens that a task gathers before it counts their n-grams.
HELD_TOKENS = 2 ** 21
#: Tokens whose n-grams are looked up at a time.
SCORED_TOKENS = 2 ** 20
#: N-grams probed at once, so that what is computed for them stays in the processor's cache.
PROBED_GRAMS = 2 ** 17
#: Words whose exact counts are sent to every task, at most; rarer ones are looked up by a join.
SENT_WORDS = 1_000_000
#: Weight of an n-gram against that of the next shorter one.
LONGER_WEIGHT = 0.6
#: Hash that stands for the end of a text.
END = np.uint64(0x5DEECE66D)


def with_ends(words: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and text numbers with an end token after each text."""
    sizes = np.bincount(texts, minlength=n)
    ends = np.cumsum(sizes)
    return np.insert(words, ends, END), np.insert(texts, ends, np.arange(n))


def gram_hashes(tokens: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams that end in each token, a row per length; 0 where one would begin before the text."""
    grams = np.zeros((ORDER, len(tokens)), np.uint64)
    grams[0] = mix(tokens + np.uint64(2))
    for k in range(1, ORDER):
        inside = (texts[1:] == texts[:-1]) & (grams[k - 1, :-1] != 0)
        grams[k, 1:] = np.where(inside, mix(tokens[1:] + mix(grams[k - 1, :-1] + np.uint64(k))), np.uint64(0))
    return grams


def bucket_of(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each n-gram; it rises with the hash."""
    return (((grams >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def bit_numbers(grams: np.ndarray, step: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit that a probe for a step of each n-gram looks at, in a bucket of ``bits`` bits."""
    entries = mix(grams + np.uint64(step))
    places = entries + np.uint64(probe) * (mix(entries) | np.uint64(1))
    return ((places >> np.uint64(32)) * np.asarray(bits, np.uint64)) >> np.uint64(32)


@dataclass(frozen=True)
class CountFilter:
    """Quantised counts of n-grams as bits, with the part, first bit and number of bits of each bucket."""

    parts: list[Broadcast]
    part: np.ndarray
    first: np.ndarray
    bits: np.ndarray

    def steps(self, grams: np.ndarray) -> np.ndarray:
        """Highest step reached without a gap; 0 if the first is missing."""
        # Frequent n-grams take the most probes, so each is looked up once.
        places_of = np.argsort(grams)
        grams = grams[places_of]
        starts = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
        times = np.diff(starts, append=len(grams))
        grams = grams[starts]
        reached = np.zeros(len(grams), np.uint8)
        parts = np.where(grams != 0, self.part[bucket_of(grams, len(self.part))], len(self.parts)).astype(np.uint16)
        order = np.argsort(parts, kind="stable")
        ends = np.cumsum(np.bincount(parts, minlength=len(self.parts) + 1))
        for k, shared in enumerate(self.parts):
            places = order[ends[k - 1] if k else 0:ends[k]]
            if len(places):
                for at in range(0, len(places), PROBED_GRAMS):
                    probed = places[at:at + PROBED_GRAMS]
                    reached[probed] = self.part_steps(shared.value, grams[probed])
                if len(self.parts) > 1 and hasattr(shared, "_path"):
                    # A worker would keep every part that it has read; this one can be read again.
                    del shared._value
        result = np.empty(len(places_of), np.uint8)
        result[places_of] = np.repeat(reached, times)
        return result

    def part_steps(self, content: np.ndarray, grams: np.ndarray) -> np.ndarray:
        reached = np.zeros(len(grams), np.uint8)
        buckets = bucket_of(grams, len(self.part))
        left, step = np.arange(len(grams)), 1
        while len(left):
            # Most absent n-grams fail their first probe, so later ones look at few.
            for probe in range(PROBES):
                held = buckets[left]
                bit = self.first[held] + bit_numbers(grams[left], step, probe, self.bits[held])
                left = left[(content[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            reached[left] = step
            step += 1
        return reached


def build_bucket(table: pa.Table) -> pa.Table:
    """The bits of one bucket from the counts of its n-grams in all tasks."""
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    grams, inverse = np.unique(read("grams", np.uint64), return_inverse=True)
    counts = np.bincount(inverse, read("n", np.uint32))
    steps = 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)
    bits = np.zeros(-(-ENTRY_BITS * int(steps.sum()) // 8) * 8, np.uint8)
    for step in range(1, steps.max() + 1):
        for probe in range(PROBES):
            bits[bit_numbers(grams[steps >= step], step, probe, len(bits))] = 1
    return pa.table({"bucket": table.column("bucket")[:1], "content": [np.packbits(bits, bitorder="little").tobytes()]})


def send_filter(sc: SparkContext, built: DataFrame, buckets: int) -> CountFilter:
    """Send all buckets to the tasks; the driver holds one part at a time."""
    parts, part, first, bits = [], np.zeros(buckets, np.int64), np.zeros(buckets, np.uint64), np.full(buckets, 8, np.uint64)
    # A zero byte at the start of each part answers for buckets without n-grams.
    held, size = [b"\0"], 1
    for row in built.toLocalIterator():
        part[row.bucket], first[row.bucket], bits[row.bucket] = len(parts), 8 * size, 8 * len(row.content)
        held.append(row.content)
        size += len(row.content)
        if size >= PART_BYTES:
            parts.append(sc.broadcast(np.frombuffer(b"".join(held), np.uint8)))
            held, size = [b"\0"], 1
    return CountFilter([*parts, sc.broadcast(np.frombuffer(b"".join(held), np.uint8))], part, first, bits)


def least_count(words: DataFrame, room: int) -> int:
    """The smallest count from which on there are at most ``room`` words."""
    sizes = words.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("size")).orderBy(F.desc("n")).collect()
    least = 100_001
    for row in sizes:
        room -= row["size"]
        if room < 0:
            break
        least = row.n
    return least


@dataclass(frozen=True)
class LanguageModel:
    """The filter, the totals behind it, and the exact counts of frequent words (hashes in order, and their counts)."""

    filter: CountFilter
    tokens: int
    words: int
    frequent: Broadcast

    def unload(self) -> None:
        """Free the executors of the model; a later use sends it again."""
        for shared in (*self.filter.parts, self.frequent):
            shared.unpersist()

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed probability of words from their counts."""
        return (counts + 0.1) / (self.tokens + 0.1 * (self.words + 1))

    def probabilities(self, steps: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Probability of each token after those before it, from the steps of its n-grams (a row per length)."""
        counts = STEP_COUNTS[steps]
        result = np.minimum(self.single(counts[0]), 1.0)
        for k in range(1, ORDER):
            before = np.where(grams[k] != 0, np.concatenate((np.zeros(1), counts[k - 1, :-1])), 0.0)
            together = np.minimum(counts[k], np.minimum(counts[k - 1], before))
            # Where the words before were never seen, the shorter n-gram says all there is.
            result = np.where(before > 0, LONGER_WEIGHT * together / np.maximum(before, 1) + (1 - LONGER_WEIGHT) * result, result)
        return result


def slices_of(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last text of each slice, with the n-gram hashes and text number of all its tokens."""
    for first, last, words, texts in hasher.slices(batch.column("text")):
        tokens, texts = with_ends(words, texts, last - first)
        yield first, last, gram_hashes(tokens, texts), texts


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower=True)
    for batch in batches:
        for first, last, words, texts in hasher.slices(batch.column("text")):
            found, n = np.unique(mix(with_ends(words, texts, last - first)[0] + np.uint64(2)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["gram", "n"])


def bucket_counts(grams: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row per bucket with the n-grams found in it and their counts, packed."""
    found, n = np.unique(grams, return_counts=True)
    ends = np.searchsorted(bucket_of(found, buckets), np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(ends))
    ends = np.append(ends[filled], len(found))
    packed = lambda values: pa.Array.from_buffers(pa.binary(), len(filled), [
        None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
    return pa.RecordBatch.from_arrays([pa.array(filled), packed(found), packed(n.astype(np.uint32))], names=["bucket", "grams", "n"])


def fit_model(texts: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of the ``text`` column, and the exact count ``n`` of every word (``gram``)."""
    sc = texts.sparkSession.sparkContext
    words = (texts.select("text").mapInArrow(count_words, "gram bigint, n bigint")
             .groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    buckets = ORDER * int(tokens) // BUCKET_GRAMS + 1

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(lower=True), [], 0
        for batch in batches:
            for _, _, grams, _ in slices_of(batch, hasher):
                held.append(grams[grams != 0])
                size += grams.shape[1]
                if size >= HELD_TOKENS:
                    yield bucket_counts(np.concatenate(held), buckets)
                    held, size = [], 0
        if held:
            yield bucket_counts(np.concatenate(held), buckets)

    built = (texts.select("text").mapInArrow(count_grams, "bucket bigint, grams binary, n binary").groupBy("bucket")
             .applyInArrow(build_bucket, "bucket bigint, content binary").checkpoint())

    frequent = words.where(F.col("n") >= least_count(words, SENT_WORDS)).toArrow()
    hashes = frequent.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    sent = sc.broadcast((hashes[order], frequent.column("n").to_numpy()[order]))
    return LanguageModel(send_filter(sc, built, buckets), int(tokens), int(distinct), sent), words


def score_texts(df: DataFrame, model: LanguageModel, words: DataFrame) -> DataFrame:
    """``df`` without ``text`` but with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability that the model gives the whole text and
    its end, ``base_score`` that of the exact counts of single words.  A null text
    counts as empty and has one token, its end.  Repeated rows are scored alike.
    """
    others = [f for f in df.schema if f.name not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]

    def score_slices(held: list[tuple[list[pa.Array], np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        frequent, counts = model.frequent.value
        steps = model.filter.steps(np.concatenate([grams.ravel() for _, grams, _ in held]))
        for columns, grams, texts in held:
            own, steps = steps[:grams.size].reshape(grams.shape), steps[grams.size:]
            words, n = grams[0], int(texts[-1]) + 1
            at = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
            sent = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
            logs = np.zeros(len(words))
            logs[sent] = np.log10(model.single(counts[at[sent]]))
            total = np.bincount(texts, np.log10(model.probabilities(own, grams)), n)
            rare = np.concatenate(([0], np.cumsum(np.bincount(texts[~sent], minlength=n))))
            yield pa.RecordBatch.from_arrays(columns + [
                pa.array(np.bincount(texts, minlength=n)), pa.array(np.bincount(texts[sent], minlength=n)),
                pa.array(np.bincount(texts, logs, n)), pa.array(total),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~sent].view(np.int64)))], names=names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(lower=True), [], 0
        for batch in batches:
            for first, last, grams, texts in slices_of(batch, hasher):
                held.append(([batch.column("others").slice(first, last - first)], grams, texts))
                size += len(texts)
                if size >= SCORED_TOKENS:
                    yield from score_slices(held)
                    held, size = [], 0
        if held:
            yield from score_slices(held)

    names = ["others", "n_tokens", "n_known", "base_score", "score", "rare"]
    schema = T.StructType([T.StructField("others", T.StructType(others)), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                                    T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
                                    T.StructField("rare", T.ArrayType(T.LongType()))])
    # Packed, so that no column of the caller can clash with those made on the way.
    scored = (df.select(F.struct(*[f"`{f.name}`" for f in others]).alias("others"), "text").mapInArrow(score, schema)
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # The rest of the words, by a join that sees every one of them.
    rest = (scored.select("row", F.explode("rare").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
            .join(words, "gram", "left").groupBy("row").agg(
                F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
                F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / (model.tokens + 0.1 * (model.words + 1)))).alias("more")))
    return scored.join(rest, "row", "left").select(
        *[f"others.`{f.name}`" for f in others], "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of the nine tenths that are not held out."""
    ensure_checkpoint_dir(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model, words = fit_model(documents.where("not held_out"))
    scored = score_texts(documents, model, words)
    model.unload()
    return scored
