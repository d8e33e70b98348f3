"""Toxicity scores from a string-kernel support vector machine.

Two words are similar when they share subsequences of three letters; gaps
between the letters lower the weight of a match but do not prevent it, so
misspelt insults and insults with inserted characters stay close to the plain
ones.  A text is described by how close its words come to each of a set of
landmark words (the Nyström method), and a linear support vector machine
separates the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster_analytics.llm.columns import add_columns, read_table

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 5000
LANDMARKS = 160
RATIO = 8
#: Weight lost for each letter that a shared subsequence spans, and its longest span.
DECAY, SPAN = 0.6, 5
#: Power of the similarity, which sets slight resemblance apart from a misspelling.
SHARPNESS = 3
#: Words less similar than this to every landmark count as neutral.
NEUTRAL = 0.125
#: Words whose similarities a task remembers; beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 200_000
#: Texts read at a time, and about how many bytes of text are scored and passed on at a time.
TEXTS, TEXT_BYTES = 512, 2_000_000
NOT_LETTERS = re.compile(r"[^\w\s]+|[\d_]+")
#: Stands before each word, so that how a word begins counts more than what it holds.
START = "^"


def words_of(text: str | None) -> list[str]:
    """Lower-case words with everything but letters taken out."""
    return NOT_LETTERS.sub("", (text or "").lower()).split()


class SubsequenceKernel:
    """Similarity of words to the landmark words, 1 for equal words."""

    def __init__(self, landmarks: list[str]):
        letters = sorted(set(START.join(["", *landmarks])))
        self.letters = {ord(c): k + 1 for k, c in enumerate(letters)}
        self.base = len(letters) + 1
        self.row = np.zeros(self.base ** 3, np.int32)
        places, codes, weights = self.subsequences(landmarks)
        found = np.unique(codes)
        self.row[found] = np.arange(1, len(found) + 1)
        self.weights = np.zeros((len(found) + 1, len(landmarks)), np.float32)
        np.add.at(self.weights, (self.row[codes], places), weights)
        self.weights /= self.norms(landmarks)

    def subsequences(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word number, code and weight of every three-letter subsequence of landmark letters."""
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        points = np.frombuffer("".join(START + w for w in words).encode("utf-32-le", "replace"), np.uint32)
        table = np.zeros(max(int(points.max(initial=0)), max(self.letters, default=0)) + 1, np.int64)
        table[list(self.letters)] = list(self.letters.values())
        symbols = table[points]
        word = np.repeat(np.arange(len(words)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(points))
        parts = []
        for last in range(2, SPAN):
            start = np.flatnonzero(left > last)
            first, third = symbols[start], symbols[start + last]
            for middle in range(1, last):
                second = symbols[start + middle]
                kept = (first > 0) & (second > 0) & (third > 0)
                code = ((first * self.base + second) * self.base + third)[kept]
                parts.append((word[start[kept]], code, np.full(len(code), DECAY ** (last + 1), np.float32)))
        return tuple(np.concatenate([p[k] for p in parts]) for k in range(3))

    @staticmethod
    def norms(words: list[str]) -> np.ndarray:
        """Length of each word's vector if no subsequence of it repeats."""
        sizes = np.array([len(w) + 1 for w in words])
        squares = sum((last - 1) * DECAY ** (2 * last + 2) * np.maximum(sizes - last, 0) for last in range(2, SPAN))
        return np.sqrt(np.maximum(squares, 1e-12))

    def similarities(self, words: list[str]) -> np.ndarray:
        """A row per word, a column per landmark."""
        places, codes, weights = self.subsequences(words)
        rows = self.row[codes]
        kept = rows > 0
        places, rows, weights = places[kept], rows[kept], weights[kept]
        width = len(self.weights)
        counted = np.bincount(places * width + rows, weights, len(words) * width).reshape(-1, width).astype(np.float32)
        return np.minimum(counted @ self.weights / self.norms(words)[:, None].astype(np.float32), 1) ** SHARPNESS


class TextReader:
    """Describes texts by their closest word to each landmark."""

    def __init__(self, landmarks: list[str]):
        self.kernel = SubsequenceKernel(landmarks)
        self.forget()

    def forget(self) -> None:
        #: Row of each known word in ``vectors``; neutral words share row 0.
        self.rows: dict[str, int] = {}
        self.vectors = np.zeros((1, self.kernel.weights.shape[1]), np.float32)

    def read(self, texts: list[str | None]) -> np.ndarray:
        """A row per text, a column per landmark."""
        words = [set(words_of(t)) for t in texts]
        if len(self.rows) > REMEMBERED_WORDS:
            self.forget()
        new = sorted(set().union(*words).difference(self.rows))
        added, total = [self.vectors], len(self.vectors)
        for k in range(0, len(new), 1000):
            part = new[k:k + 1000]
            close = self.kernel.similarities(part)
            near = np.flatnonzero(close.max(axis=1, initial=0) >= NEUTRAL)
            self.rows.update(dict.fromkeys(part, 0))
            self.rows.update(zip([part[i] for i in near], range(total, total + len(near))))
            total += len(near)
            added.append(close[near])
        self.vectors = np.concatenate(added)
        find = self.rows.__getitem__
        features = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        for k, found in enumerate(words):
            rows = set(map(find, found))
            if len(rows) > 1:
                features[k] = self.vectors[list(rows)].max(axis=0)
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, one weight per landmark, the bias, and the slope and shift from margin to log odds."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, reader: TextReader, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        margins = reader.read(texts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-(self.slope * margins + self.shift)))


#: Scores every text 0.
UNTAUGHT = ToxicityModel(["none"], np.zeros(1), 0.0, 0.0, -30.0)


def telling_words(text: str | None) -> set[str | None]:
    """The words of a text that can be landmarks, and None, which stands for the text itself."""
    return {w for w in words_of(text) if len(w) > 3} | {None}


def choose_landmarks(counts: dict[str | None, tuple[int, int]]) -> list[str]:
    """The words that most clearly tell toxic texts from clean ones: ``RATIO`` times as common there at least.

    ``counts`` has the number of toxic and of clean texts with each of their :func:`telling_words`.
    """
    n_toxic, n_clean = (max(n, 1) for n in counts.get(None, (0, 0)))
    ratio = {w: (n / n_toxic) / ((clean + 0.5) / n_clean) for w, (n, clean) in counts.items() if w is not None and n > 1}
    gain = {w: counts[w][0] * np.log(r) for w, r in ratio.items() if r >= RATIO}
    return sorted(gain, key=lambda w: (-gain[w], w))[:LANDMARKS]


def fit_toxicity(texts: list[str | None], labels: list[int], penalty: float = 0.3) -> ToxicityModel:
    """Fit on labelled texts; without toxic examples every text scores 0."""
    toxic = np.array(labels, dtype=bool)
    seen = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic):
        seen[bool(label)].update(telling_words(text))
    landmarks = choose_landmarks({w: (n, seen[False][w]) for w, n in seen[True].items()})
    if not landmarks:
        return UNTAUGHT
    reader = TextReader(landmarks)
    features = np.concatenate([reader.read(texts[k:k + TEXTS]) for k in range(0, len(texts), TEXTS)])
    return fit_features(landmarks, features, toxic, penalty)


def fit_features(landmarks: list[str], features: np.ndarray, toxic: np.ndarray, penalty: float = 0.3) -> ToxicityModel:
    """Fit on labelled texts that a :class:`TextReader` has described, one per row."""
    # Nyström: coordinates in which inner products between landmarks equal their similarities.
    values, vectors = np.linalg.eigh(SubsequenceKernel(landmarks).similarities(landmarks).astype(float))
    mapping = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    points = np.hstack([features @ mapping, np.ones((len(features), 1))])
    solution = separate(points, np.where(toxic, 1.0, -1.0), penalty)
    slope, shift = calibrate(points @ solution, toxic)
    return ToxicityModel(landmarks, mapping @ solution[:-1], float(solution[-1]), slope, shift)


def separate(points: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by damped Newton steps; the last weight is the bias.

    The rarer class weighs more per point, by the root of the ratio of their sizes.
    """
    ridge = np.diag([1.0] * (points.shape[1] - 1) + [1e-6])
    share = np.sqrt(np.where(target > 0, (target < 0).sum() / max((target > 0).sum(), 1), 1.0))

    def loss(weights: np.ndarray) -> float:
        return weights @ ridge @ weights + penalty * (share * np.maximum(0, 1 - target * (points @ weights)) ** 2).sum()

    weights = np.zeros(points.shape[1])
    while True:
        held = target * (points @ weights) < 1
        weighted = penalty * share[held] * points[held].T
        goal = np.linalg.solve(ridge + weighted @ points[held], weighted @ target[held])
        size, now = 1.0, loss(weights)
        while size > 1e-6 and loss(weights + size * (goal - weights)) > now - 1e-4 * size * abs(now):
            size /= 2
        if size <= 1e-6:
            return weights
        weights = weights + size * (goal - weights)


def calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to labels (slightly smoothed)."""
    n = toxic.sum()
    wanted = np.where(toxic, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    points = np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-points @ curve))
        step = np.linalg.solve(points.T @ (points * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), points.T @ (wanted - p))
        curve += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(curve[0]), float(curve[1])


def fit_from_labels(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents, taken in the order of a hash of their id.

    Texts are read where they lie: only counts of words and a row of ``LANDMARKS``
    numbers per document are collected, however long the documents are.
    """
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(limit)
    training = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("toxic").cast("boolean").alias("toxic"), "text")

    def list_words(column: pa.Array) -> list[pa.Array]:
        return [pa.array([list(telling_words(t)) for t in column.to_pylist()], pa.list_(pa.string()))]

    listed = add_columns(training, "text", [T.StructField("words", T.ArrayType(T.StringType()))], lambda: list_words, TEXT_BYTES)
    counts = (listed.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).where("toxic > 1").collect())
    landmarks = choose_landmarks({r.word: (r.toxic, r.clean) for r in counts})
    if not landmarks:
        return UNTAUGHT

    def make():
        reader = TextReader(landmarks)

        def describe(column: pa.Array) -> list[pa.Array]:
            parts = [reader.read(column.slice(k, TEXTS).to_pylist()) for k in range(0, len(column), TEXTS)]
            return [pa.array([row.tobytes() for part in parts for row in part], pa.binary())]

        return describe

    described = add_columns(training, "text", [T.StructField("features", T.BinaryType())], make, TEXT_BYTES)
    rows = sorted(described.select("doc_id", "toxic", "features").collect())
    features = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(len(rows), -1)
    return fit_features(landmarks, features, np.array([r.toxic for r in rows]))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``df`` with the probability that each whole text is toxic; a null text scores like an empty one."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        reader = TextReader(model.landmarks)

        def compute(column: pa.Array) -> list[pa.Array]:
            parts = [model.scores(reader, column.slice(k, TEXTS).to_pylist()) for k in range(0, len(column), TEXTS)]
            return [pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())]

        return compute

    return add_columns(df, text, [T.StructField(score, T.DoubleType())], make, TEXT_BYTES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels are learned only from the four fifths that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_from_labels(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model, score="score")
    return scored.select("doc_id", "held_out", "score", F.expr("int(score >= 0.5)").alias("predicted"))
