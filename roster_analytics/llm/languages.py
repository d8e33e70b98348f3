"""Language identification by cross-parsing against text of each language.

A suffix automaton of labelled text recognises every substring of that text.  A
new text is parsed greedily into the longest phrases the automaton knows; text
in the same language needs few, long phrases.  The language with the fewest
phrases for the text wins.  Texts are read as UTF-8 bytes, so every script counts
in full however many characters it has.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster_analytics.llm.columns import add_columns, read_table

UNKNOWN = "und"
#: Sampled documents per language and the characters of each that enter the automaton.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 600
#: Texts are parsed in blocks of so many bytes; no phrase crosses a border.
BLOCK = 512
#: Texts parsed side by side.
TEXTS = 512
#: Everything but letters and the marks upon them separates words.
NOT_LETTERS, LETTER = regex.compile(r"[^\p{L}\p{M}]+"), regex.compile(r"\p{L}")


def letters_of(text: str | None) -> str:
    """The words of a text in lower case, letters only, one space around each; empty without letters."""
    words = NOT_LETTERS.sub(" ", text or "").strip()
    return f" {words.lower()} " if LETTER.search(words) else ""


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Automaton of all substrings: per state, the next state by symbol; state 0 is the start."""
    follow: list[dict[int, int]] = [{}]
    length, link = [0], [-1]
    last = 0
    for symbol in symbols:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = follow[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
        last = state
    return follow


class Language:
    """Counts the phrases of many texts at once, one byte of every block per step."""

    def __init__(self, sample: str):
        letters = bytes_of(letters_of(sample))
        alphabet = np.unique(letters)
        #: Symbol of each byte; 0 pads the last block of a text, 1 is foreign to the language.
        self.symbols = np.ones(256, np.uint8)
        self.symbols[0] = 0
        self.symbols[alphabet] = np.arange(2, len(alphabet) + 2)
        follow = suffix_automaton(self.symbols[letters].tolist())
        # Next state by state and symbol; -1 ends the phrase.
        self.width = len(alphabet) + 2
        table = np.full((len(follow), self.width), -1, np.int32)
        table[:, 0] = np.arange(len(follow))
        for state, row in enumerate(follow):
            table[state, list(row)] = list(row.values())
        self.table, self.restart = table.ravel(), np.maximum(table[0], 0)

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Phrases in each block of bytes (a column per block).

        A phrase is the longest known string from its start on; a foreign
        byte starts a phrase and belongs to it.
        """
        state = np.zeros(blocks.shape[1], np.int32)
        ended = np.zeros(blocks.shape[1], np.int32)
        for symbols in self.symbols[blocks]:
            following = self.table[state * self.width + symbols]
            over = following < 0
            ended += over
            state = np.where(over, self.restart[symbols], following)
        return ended + 1


def bytes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


class LanguageParser:
    """Chooses among languages by the phrases each needs for a text."""

    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        self.languages = [Language(samples[name]) for name in self.names]

    def languages_of(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language of each text and how far it is ahead: 0 for a tie with the second best, near 1 for no contest."""
        letters = [letters_of(text).encode("utf-8", "replace") for text in texts]
        sizes = np.array([-(-len(text) // BLOCK) for text in letters], np.int64)
        if not self.languages or not sizes.sum():
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        blocks = np.frombuffer(b"".join(text.ljust(n * BLOCK, b"\0") for text, n in zip(letters, sizes)), np.uint8).reshape(-1, BLOCK)
        known = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[known]
        columns = np.ascontiguousarray(blocks.T)
        counts = np.array([np.add.reduceat(language.phrases(columns), starts) for language in self.languages])
        ranked = np.sort(counts, axis=0)
        second = ranked[1] if len(counts) > 1 else ranked[0] + np.array([len(letters[k]) for k in known])
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for k, best, score in zip(known, counts.argmin(axis=0), 1 - ranked[0] / second):
            names[k], scores[k] = self.names[best], float(score)
        return names, scores


def sample_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> dict[str, str]:
    """A bounded sample of text per language: evenly hashed documents, an excerpt from anywhere in each.

    Rows with a null text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    key = F.xxhash64("text")
    chosen = rows.groupBy("lang", F.pmod(key, F.lit(SAMPLE_DOCUMENTS)).alias("slot")).agg(F.min(key).alias("key"))
    start = F.pmod(key, F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    excerpts = (rows.select("lang", key.alias("key"), F.substring("text", start, F.lit(SAMPLE_CHARACTERS)).alias("excerpt"))
                .join(F.broadcast(chosen), ["lang", "key"]).select("lang", "key", "excerpt").distinct()
                .orderBy("lang", "key").collect())
    samples: dict[str, str] = {}
    for row in excerpts:
        samples[row.lang] = samples.get(row.lang, "") + "\n" + row.excerpt
    return samples


def identify_languages(df: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1); null texts and texts without letters are ``und`` with score 0.

    Equal phrase counts go to the language first in alphabetical order.
    """
    shared = df.sparkSession.sparkContext.broadcast(samples)

    def make():
        parser = LanguageParser(shared.value)

        def compute(column: pa.Array) -> Iterable[pa.Array]:
            names, scores = [], []
            for k in range(0, len(column), TEXTS):
                found = parser.languages_of(column.slice(k, TEXTS).to_pylist())
                names += found[0]
                scores += found[1]
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return compute

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_columns(df, text, fields, make)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from samples of the two thirds that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    samples = sample_languages(documents.where("not held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), samples).drop("text")
