"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into words, and the different words of many texts are merged
together over one pair occurrence index: every adjacent pair of symbols maps to
all its positions, the active merge ranks are applied in ascending order, each
to all its positions at once, and each merge updates only the position lists of
the pairs beside it.  The tokens of the texts are then put together from those
of their words.

Token ids are stored as packed little-endian unsigned 32-bit integers, the
layout training data loaders read.
"""

from __future__ import annotations

import json
import os
import re
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster_analytics.llm.columns import add_columns, read_table

#: The split pattern of byte-level BPE vocabularies, white space as Unicode defines it.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: First bytes of the white space beyond ASCII, and of other characters.
WIDE_SPACES = [0xC2, 0xE1, 0xE2, 0xE3]
#: Rank of pairs that are never merged.
UNMERGED = 2 ** 31
#: Bytes of text encoded at a time; a longer text is encoded alone.
TEXT_BYTES = 3_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Merges, token bytes and special tokens of one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        ids = stored["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in stored["added_tokens"]}
        token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        token_bytes |= {i: token for token, i in self.special.items()}
        #: The bytes of each token, by id.
        self.token_bytes = pa.array([token_bytes.get(i) for i in range(max(token_bytes) + 1)], pa.binary())
        self.byte_ids = [ids[c] for c in byte_characters()]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        #: (left id, right id, merged id) by rank.
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]


def content_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a text or binary column without nulls, and where each value begins, with the end of the last."""
    bounds = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    data = column.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content[bounds[0]:bounds[-1]], bounds - bounds[0]


def binary_column(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`content_of`."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)])


class Partners:
    """Ranks of all merges of one symbol with those on one side of it."""

    def __init__(self, own: np.ndarray, others: np.ndarray, symbols: int):
        self.ranks = np.argsort(own, kind="stable")
        self.others = others[self.ranks]
        self.bounds = np.searchsorted(own[self.ranks], np.arange(symbols + 1)).tolist()
        # The last place stands for the border of a piece, which is symbol -1.
        self.found = np.full(symbols + 1, UNMERGED)

    def rank(self, symbol: int, beside: np.ndarray) -> np.ndarray:
        """Rank of the merge of ``symbol`` with each of the symbols beside it."""
        part = slice(self.bounds[symbol], self.bounds[symbol + 1])
        self.found[self.others[part]] = self.ranks[part]
        ranks = self.found[beside]
        self.found[self.others[part]] = UNMERGED
        return ranks


class Encoder:
    """Encodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges, self.special = vocabulary.merges, vocabulary.special
        left, right, _ = np.array(self.merges, np.int64).reshape(-1, 3).T
        symbols = len(vocabulary.token_bytes)
        self.before, self.after = Partners(right, left, symbols), Partners(left, right, symbols)
        #: Symbol of each byte and of the border of a piece, and the rank of each pair of those.
        self.first_symbols = np.array([*vocabulary.byte_ids, -1])
        self.first_ranks = np.array([*(self.after.rank(s, self.first_symbols) for s in vocabulary.byte_ids), np.full(257, UNMERGED)])
        self.pieces = regex.compile(PIECES).findall
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile(b"|".join(map(re.escape, longest_first))).finditer
        self.white, self.plain, self.letter = np.zeros((3, 256), bool)
        self.white[[*range(9, 14), 32]] = True
        self.plain[:] = ~self.white
        self.plain[WIDE_SPACES] = False
        self.letter[[*range(65, 91), *range(97, 123)]] = True

    def word_starts(self, content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the words of adjoining texts begin; strings of special tokens stand alone.

        Words are cut only where pieces are as well: before the last white space ahead
        of another character, between any other white space and that character, and
        before white space that follows another character.
        """
        data, special = content.tobytes() if self.special else b"", []
        if any(s in data for s in self.special):
            special = [(a + m.start(), a + m.end()) for a, b in zip(bounds.tolist(), bounds[1:].tolist()) for m in self.specials(data[a:b])]
        ends = np.concatenate((bounds, np.array(special, np.int64).ravel()))
        white, plain = self.white[content], self.plain[content]
        ahead = np.append(plain[1:], False)
        ahead[ends - 1] = False  # what follows belongs to another text
        starts = white & ahead
        starts[1:] |= plain[1:] & white[:-1] & (content[:-1] != 32) | white[1:] & ~white[:-1] & (content[:-1] < 128)
        starts[ends[ends < len(content)]] = True
        for a, b in special:
            starts[a + 1:b] = False
        return np.flatnonzero(starts)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed token ids of each text; a null text has none."""
        content, bounds = content_of(texts.cast(pa.binary()).fill_null(b""))
        if not len(content):
            return pa.array([b""] * len(texts), pa.binary())
        starts = self.word_starts(content, bounds)
        words = binary_column(content, np.append(starts, len(content))).dictionary_encode()
        tokens, ends = content_of(self.merge(words.dictionary).take(words.indices))
        return binary_column(tokens, ends[np.searchsorted(starts, bounds)])

    def piece_ends(self, words: pa.Array, content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the pieces of all words end."""
        others = np.add.reduceat(~self.letter[content], bounds[:-1], dtype=np.int64) - (content[bounds[:-1]] == 32)
        odd = np.flatnonzero(others)  # all others are letters with or without a space before them: one piece
        inner = []
        for end, word in zip(bounds[odd].tolist(), words.take(pa.array(odd)).to_pylist()):
            for piece in self.pieces(word.decode())[:-1]:
                end += len(piece.encode())
                inner.append(end)
        return np.sort(np.concatenate((bounds[1:], np.array(inner, np.int64))))

    def merge(self, words: pa.Array) -> pa.Array:
        """Packed token ids of different words: all merges are applied to all words through the pair occurrence index."""
        content, bounds = content_of(words)
        borders = self.piece_ends(words, content, bounds)
        values = np.insert(content.astype(np.int64), borders, 256)
        bounds = bounds + np.searchsorted(borders, bounds, "right")
        special = {bounds[k]: (bounds[k + 1], i) for s, i in self.special.items() if (k := pc.index(words, pa.scalar(s, pa.binary())).as_py()) >= 0}
        for start, (end, _) in special.items():
            values[start:end] = 256
        symbols = self.first_symbols[values]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)

        # The index: positions of every pair that has a merge, by the rank of the merge.
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(ranks: np.ndarray, positions: np.ndarray) -> None:
            merged = np.flatnonzero(ranks < UNMERGED)
            if not len(merged):
                return
            ranks = ranks[merged]
            order = ranks.argsort(kind="stable")
            ranks, positions = ranks[order], positions[merged[order]]
            begins = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for begin, end, rank in zip(begins, [*begins[1:], len(ranks)], ranks[begins].tolist()):
                if rank not in places:
                    places[rank] = []
                    heappush(active, rank)
                places[rank].append(positions[begin:end])

        file(self.first_ranks[values[:-1], values[1:]], np.arange(len(values) - 1))
        while active:
            r = heappop(active)
            left, right, merged = self.merges[r]
            at = np.concatenate(places.pop(r))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # an earlier merge may have taken one of the two
            if left == right:
                at = every_other(np.unique(at), after)
            taken = after[at]
            end = after[taken]
            symbols[at], symbols[taken] = merged, -2
            after[at], before[end] = end, at
            start = before[at]
            file(np.concatenate((self.before.rank(merged, symbols[start]), self.after.rank(merged, symbols[end]))), np.concatenate((start, at)))
        for start, (_, i) in special.items():
            symbols[start] = i
        kept = symbols >= 0
        ends = np.concatenate(([0], np.cumsum(kept)))[bounds]
        return binary_column(symbols[kept].astype("<u4").view(np.uint8), ends * 4)


def every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of each run of overlapping pairs of one symbol: the first, the third and so on."""
    numbers = np.arange(len(at))
    follows = np.zeros(len(at), bool)
    follows[1:] = after[at[:-1]] == at[1:]
    return at[(numbers - np.maximum.accumulate(np.where(follows, 0, numbers))) % 2 == 0]


def decode(packed: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """The texts of packed token ids."""
    content, bounds = content_of(packed.cast(pa.binary()).fill_null(b""))
    found = token_bytes.take(pa.array(np.frombuffer(content.tobytes(), "<u4")))
    if found.null_count:
        raise ValueError("a token id is not in the vocabulary")
    joined, ends = content_of(found)
    texts = binary_column(joined, ends[bounds // 4])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # tokens that end within a character
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """``df`` with a binary column of packed token ids.

    Null and empty texts have no tokens (an empty value).  Repeated rows are
    encoded alike; all other columns pass unchanged.  ``decoded`` names a further
    column for the text that the ids decode to, as :func:`decode_tokens` adds it,
    without a second pass through Python.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encoder = Encoder(shared.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            encoded = encoder.encode(column)
            return [encoded] + ([decode(encoded, shared.value.token_bytes)] if decoded else [])

        return compute

    fields = [T.StructField(tokens, T.BinaryType())] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    return add_columns(df, text, fields, make, TEXT_BYTES)


def decode_tokens(df: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``df`` with the text of a column of packed token ids, special tokens included.

    Bytes that are not valid UTF-8 become the replacement character; null is
    read as no tokens, which gives the empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary.token_bytes)

    return add_columns(df, tokens, [T.StructField(text, T.StringType())],
                       lambda: lambda column: [decode(column, shared.value)], TEXT_BYTES)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text prove the round trip."""
    vocabulary = Vocabulary(path or vocabulary_path())
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, vocabulary, decoded="decoded").select(
        "doc_id",
        F.expr("bigint(length(tokens) div 4)").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
