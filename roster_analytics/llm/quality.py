"""Weakly supervised text quality: simple rules vote, their accuracies are estimated, the posterior decides.

No rule is trusted alone.  Each rule votes for good or poor text or abstains.
Expectation-maximisation over all documents' vote patterns estimates how often
each rule is right without any labels, and a text is kept when the posterior
probability of good quality reaches the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.columns import read_table
from roster_analytics.session import ensure_checkpoint_dir

#: White space between words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window whose repetition within a text counts.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Votes poor where ``poor`` holds, else good where ``good`` holds, else abstains."""

    name: str
    poor: str
    good: str


#: Conditions on the columns of :func:`text_signals`; rates are per word.
RULES = [
    Rule("repetition", "n_repeat_words > 0.2 * n_words", "n_repeat_words <= 0.05 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    Rule("word_length", "word_chars not between 3 * n_words and 10 * n_words", "word_chars between 3.5 * n_words and 8 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_lines > 1 and n_dup_lines = 0"),
    Rule("variety", "n_distinct_words < 0.2 * n_words", "n_distinct_words >= 0.3 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals <= 0.1 * word_chars"),
    Rule("exclamations", "n_exclamations > 0.1 * n_words", "n_exclamations <= 0.01 * n_words"),
    Rule("length", "n_words < 10", "n_words >= 50"),
]


def count_of(characters: str, text: str = "text") -> F.Column:
    """How often characters of a class occur in a text column."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def text_signals(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without the text but with its counts (all bigint); a null text counts as empty.

    ``n_repeat_words`` counts the words inside windows of five words that occur
    twice or more in the text, the first occurrence included.  Columns of ``df``
    with the names of signals are replaced.
    """
    signals = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "n_symbols",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_distinct_words": "size(array_distinct(words))",
        "n_capitals": "n_capitals",
        "n_exclamations": "n_exclamations",
        # Places of repeated windows, ascending: each covers the words up to the next place, five at most.
        "n_repeat_words": f"""aggregate(zip_with(places, slice(places, 2, greatest(size(places) - 1, 0)),
            (here, next) -> least({WINDOW}, coalesce(next - here, {WINDOW}))), 0, (total, covered) -> total + covered)""",
    }
    others = [c for c in df.columns if c not in {*signals, text}]
    # Packed, so that no column of the caller can clash with those made on the way.
    whole = df.select(F.struct(*[f"`{c}`" for c in others]).alias("others"), F.coalesce(text, F.lit("")).alias("text"))
    space = f"[{SPACES}]+"
    words = whole.select(
        "others",
        F.array_remove(F.split("text", space), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "").alias("lines"),
        count_of(SYMBOLS).alias("n_symbols"),
        count_of("A-Z").alias("n_capitals"),
        count_of("!").alias("n_exclamations"))
    windows = words.select("*", F.expr(f"""
        if(size(words) < {WINDOW}, array(), transform(sequence(1, size(words) - {WINDOW - 1}),
            start -> xxhash64(slice(words, start, {WINDOW}))))""").cast("array<bigint>").alias("windows"))
    # Sorting brings equal windows together; most texts repeat none and skip it.
    ordered = windows.select("*", F.expr("""
        if(size(array_distinct(windows)) = size(windows), array(),
           array_sort(transform(windows, (window, at) -> struct(window, at))))
        """).cast("array<struct<window:bigint,at:int>>").alias("ordered"))
    places = ordered.select("*", F.expr("""
        array_sort(array_distinct(flatten(filter(
            zip_with(ordered, slice(ordered, 2, greatest(size(ordered) - 1, 0)),
                (a, b) -> if(a.window = b.window, array(a.at, b.at), null)), pair -> pair is not null))))
        """).alias("places"))
    return places.select(*[f"others.`{c}`" for c in others], *[F.expr(e).cast("bigint").alias(name) for name, e in signals.items()])


def votes(rules: list[Rule]) -> list[F.Column]:
    """One column per rule: -1 poor, 1 good, 0 abstains."""
    return [F.when(F.expr(r.poor), -1).when(F.expr(r.good), 1).otherwise(0).alias(r.name) for r in rules]


@dataclass(frozen=True)
class VoteModel:
    """Prior log odds of good quality and what each rule's two votes add to them."""

    prior: float
    good: dict[str, float]
    poor: dict[str, float]

    def probability(self) -> F.Column:
        """Posterior probability of good quality from the vote columns."""
        odds = F.lit(self.prior)
        for name in self.good:
            odds += F.when(F.col(name) == 1, self.good[name]).when(F.col(name) == -1, self.poor[name]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(df: DataFrame, rules: list[Rule] = RULES, tolerance: float = 1e-6) -> VoteModel:
    """Estimate the rules' accuracies from the vote columns of all rows by expectation-maximisation.

    Spark reduces the rows to counts of distinct vote patterns (at most three to
    the power of the number of rules), which is all that the steps need.  They
    end when no posterior moves by more than ``tolerance``.  The start, a
    majority vote, fixes which of the two classes is the good one.  With no rows
    the model trusts every rule equally.
    """
    names = [r.name for r in rules]
    patterns = [(row[:-1], row[-1]) for row in df.groupBy(*names).count().orderBy(*names).collect()]
    posterior = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    while True:
        weight = {1: 1.0, -1: 1.0}
        seen = {(k, vote, kind): 1.0 for k in range(len(names)) for vote in (-1, 1) for kind in (-1, 1)}
        for (cast, n), p in zip(patterns, posterior):
            for kind, share in ((1, n * p), (-1, n * (1 - p))):
                weight[kind] += share
                for k, vote in enumerate(cast):
                    if vote:
                        seen[k, vote, kind] += share
        adds = {vote: {name: math.log(seen[k, vote, 1] / weight[1]) - math.log(seen[k, vote, -1] / weight[-1])
                       for k, name in enumerate(names)} for vote in (-1, 1)}
        prior = math.log(weight[1] / weight[-1])
        odds = [prior + sum(adds[v][name] for v, name in zip(cast, names) if v) for cast, _ in patterns]
        updated = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
        moved = max((abs(a - b) for a, b in zip(updated, posterior)), default=0.0)
        posterior = updated
        if moved <= tolerance:
            return VoteModel(prior, adds[1], adds[-1])


def judge_quality(signals: DataFrame, rules: list[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """``signals`` with one vote column per rule, ``p_good`` (probability) and ``good``."""
    ensure_checkpoint_dir(signals.sparkSession)
    signals = signals.checkpoint()  # the texts are read once, not for the fit and again for the verdict
    names = {"p_good", "good", *(r.name for r in rules)}
    voted = signals.select(*[f"`{c}`" for c in signals.columns if c not in names], *votes(rules))
    model = fit_votes(voted, rules)
    return voted.withColumn("p_good", model.probability()).withColumn("good", F.col("p_good") >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document: hard limits first, then the learned probability."""
    signals = text_signals(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge_quality(signals).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good")
