"""Removal of passages that already stand in an earlier document.

Texts are recompressed: in each round, runs of one symbol and then pairs of
neighbouring symbols get new names that depend on nothing but what they stand
for, so equal passages are parsed alike everywhere but at their ends.  Every
window of words is filed under one high-level symbol of its inside.  Only
symbols that several documents share can belong to a repeat; their windows are
compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.columns import read_table
from roster_analytics.llm.word_hashes import FACTOR, INVERSE, WordHasher, mix, powers, shingle_hashes
from roster_analytics.session import ensure_checkpoint_dir

#: Rounds of naming runs and pairs; symbols of the second stand for up to four words, runs aside.
ROUNDS = 2
WINDOW = 13


def recompress(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context of every top-level symbol: the first word and the end of the words that its parsing depends on.

    Within equal words, equal contexts hold equal symbols.  A symbol that depends
    on the border of its text has a start below 0.
    """
    start = np.arange(len(names))
    stop = start + 1
    for level in range(ROUNDS):
        if not len(names):
            break
        # A run is a symbol as long as it lasts, which its neighbours show.
        first = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (texts[1:] != texts[:-1]))))
        last = np.append(first[1:], len(names)) - 1
        inner = texts[np.maximum(first - 1, 0)] == texts[first]
        inner[0] = False
        ends = texts[np.minimum(last + 1, len(names) - 1)] == texts[last]
        ends[-1] = False
        start = np.where(inner, start[np.maximum(first - 1, 0)], -1)
        stop = np.where(ends, stop[np.minimum(last + 1, len(names) - 1)], len(names) * WINDOW + stop[-1])
        base, texts = names[first], texts[first]
        names = mix(base + (last - first).astype(np.uint64))
        # A left symbol takes the right symbol after it as its partner; the names decide who is which.
        left = (mix(base + np.uint64(level + 1)) >> np.uint64(63)) == 0
        paired = np.zeros(len(names), bool)
        paired[:-1] = left[:-1] & ~left[1:] & (texts[1:] == texts[:-1])
        taken = np.concatenate(([False], paired[:-1]))
        at = np.flatnonzero(paired)
        names[at] = mix(names[at] * np.uint64(3) + names[at + 1])
        stop[at] = stop[at + 1]
        names, texts, start, stop = names[~taken], texts[~taken], start[~taken], stop[~taken]
    return start, stop


class Windows:
    """The windows of adjoining texts: where each begins, its word hash, and the hash of the symbol it is filed under."""

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        self.hashes = shingle_hashes(words, WINDOW)
        self.starts = np.flatnonzero(texts[:len(self.hashes)] == texts[WINDOW - 1:]) if len(self.hashes) else np.zeros(0, np.int64)
        self.hashes, self.texts = self.hashes[self.starts], texts[self.starts]
        start, stop = recompress(words, texts)
        usable = (start >= 0) & (stop - start <= WINDOW)
        start, stop = start[usable], stop[usable]
        # The name of a symbol with its context: all the words that decided its parsing.  48 bits do, as shared
        # names only select windows to compare.
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(FACTOR, len(words)))))
        symbols = mix((sums[stop] - sums[start]) * powers(INVERSE, len(words) + 1)[start]) >> np.uint64(16)
        # Of the symbols inside a window the one with the smallest name is chosen; 0 where there is none.
        best = np.full(len(words) + 1, np.iinfo(np.uint64).max)
        for shift in range(WINDOW):
            fits = (start - shift >= 0) & (start - shift + WINDOW >= stop)
            at = start[fits] - shift
            best[at] = np.minimum(best[at], symbols[fits])
        best[best == np.iinfo(np.uint64).max] = 0
        self.symbols = best[self.starts]


def distinct_pairs(texts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, texts))
    texts, values = texts[order], values[order]
    fresh = np.ones(len(texts), bool)
    fresh[1:] = (texts[1:] != texts[:-1]) | (values[1:] != values[:-1])
    return texts[fresh], values[fresh]


def per_slice(df: DataFrame, schema: str, rows) -> DataFrame:
    """``df`` with a ``text`` through ``rows(batch, first, last, words, texts)``, which returns the columns of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in batches:
            for first, last, words, texts in hasher.slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(rows(batch, first, last, words, texts), names=names)

    return df.mapInArrow(run, schema)


def longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def lists(column: pa.Array, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of arrays and the row of each."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(column)), sizes)


def members(texts: np.ndarray, values: np.ndarray, column: pa.Array) -> np.ndarray:
    """Whether each value is in the array that its text has in ``column``."""
    held, rows = lists(column, texts)
    key = lambda t, v: mix(v + mix(t.astype(np.uint64) + np.uint64(1)))
    return np.isin(key(texts, values), key(rows, held))


def summary(batch, first, last, words, texts) -> list[pa.Array]:
    sizes = np.bincount(texts, minlength=last - first)
    ends = np.cumsum(sizes)
    places = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words + mix(places.astype(np.uint64))))))
    return [batch.column("id").slice(first, last - first), longs(mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))), pa.array(sizes)]


def file_windows(batch, first, last, words, texts) -> list[pa.Array]:
    windows = Windows(words, texts)
    texts, symbols = distinct_pairs(windows.texts, windows.symbols)
    return [batch.column("id").take(pa.array(texts + first)), longs(symbols)]


def compare_windows(batch, first, last, words, texts) -> list[pa.Array]:
    windows = Windows(words, texts)
    shared = members(windows.texts, windows.symbols, batch.column("symbols").slice(first, last - first)) | (windows.symbols == 0)
    texts, hashes = distinct_pairs(windows.texts[shared], windows.hashes[shared])
    return [batch.column("id").take(pa.array(texts + first)), longs(hashes)]


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``id``, ``n_words``, ``n_removed``, ``kept``), one per row of ``df``.

    A word goes if a window of 13 words around it also starts in a document with
    a smaller id.  Windows are judged on the texts as given.  ``kept`` has the
    other words, one space between them.  Null texts and texts without words
    keep the empty text.  A row with a null id loses nothing and takes nothing
    from others; rows with equal ids count as one document.
    """
    ensure_checkpoint_dir(df.sparkSession)
    texts = df.select(F.col(id).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    known = texts.where("id is not null")
    # Copies of a whole earlier document need no windows.
    sizes = per_slice(known, "id bigint, words bigint, n bigint", summary).checkpoint()
    copies = (sizes.join(sizes.groupBy("words").agg(F.min("id").alias("source")), "words")
              .groupBy("id").agg(F.expr("bool_and(source < id)").alias("copied")).checkpoint())
    # All further steps read the texts from this one exchange by id.
    dealt = known.join(copies, "id")
    originals = dealt.where("not copied").select("id", "text")

    filed = per_slice(originals, "id bigint, symbol bigint", file_windows)
    several = filed.where("symbol <> 0").groupBy("symbol").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("symbol")
    # Windows inside one long run have no symbol of their own and are always compared.
    marked = (filed.join(several, "symbol").select("id", "symbol").union(filed.where("symbol = 0")).groupBy("id").agg(F.collect_list("symbol").alias("symbols")))
    windows = per_slice(originals.join(marked, "id"), "id bigint, window bigint", compare_windows)
    earliest = windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    repeats = (windows.join(earliest, "window").where("id > low").groupBy("id").agg(F.collect_list("window").alias("repeats")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in batches:
            values, copied = batch.column("text").cast(pa.binary()), batch.column("copied").to_pylist()
            for first, last, words, places in hasher.slices(batch.column("text")):
                n = last - first
                sizes = np.bincount(places, minlength=n)
                hashes = shingle_hashes(words, WINDOW)
                starts = np.flatnonzero(places[:len(hashes)] == places[WINDOW - 1:]) if len(hashes) else np.zeros(0, np.int64)
                found = starts[members(places[starts], hashes[starts], batch.column("repeats").slice(first, n))]
                change = np.zeros(len(words) + 1, np.int64)
                change[found] += 1
                change[found + WINDOW] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed = np.bincount(places[gone], minlength=n)
                ends = np.cumsum(sizes)
                kept = []
                for k, value in enumerate(values.slice(first, n).to_pylist()):
                    if copied[first + k] and sizes[k] >= WINDOW:
                        removed[k] = sizes[k]
                        kept.append(b"")
                    elif removed[k]:
                        left = np.flatnonzero(~gone[ends[k] - sizes[k]:ends[k]]).tolist()
                        parts = value.split()
                        kept.append(b" ".join([parts[i] for i in left]))
                    else:
                        kept.append(b" ".join(value.split()))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, n), pa.array(sizes), pa.array(removed),
                                                  pa.array(kept, pa.binary()).cast(pa.string())],
                                                 names=["id", "n_words", "n_removed", "kept"])

    unnamed = texts.where("id is null").select("id", "text", F.lit(False).alias("copied"), F.expr("cast(null as array<bigint>)").alias("repeats"))
    judged = dealt.join(repeats, "id", "left").select("id", "text", "copied", "repeats").union(unnamed)
    return judged.mapInArrow(keep, "id bigint, n_words bigint, n_removed bigint, kept string")


def document_remains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
