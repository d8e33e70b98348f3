"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; only :func:`search_key` needs Python (Unicode decomposition
has no SQL function) and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hints granted per attempt for each difficulty; any other value gets none.
HINT_ALLOWANCE = {"Easy": 3, "Normal": 2, "Hard": 1}

LONG_MASK = 0x7FFFFFFFFFFFFFFF


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(ts))


def draw_hash(*parts: str | Column) -> Column:
    """Non-negative 63-bit hash of the parts, used as a reproducible random draw.

    Unlike ``rand()`` it depends only on the values, never on partitioning or
    task retries, so a draw is the same on every run over the same input.
    """
    return F.xxhash64(*[col(p) for p in parts]).bitwiseAND(F.lit(LONG_MASK))


def normalised_selection(selection: str | Column) -> Column:
    """Selection as a set: null becomes empty, null and repeated elements go, sorted."""
    s = F.coalesce(col(selection), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.filter(s, lambda x: x.isNotNull())))


def missing_teams(selection: str | Column, teams: str | Column) -> Column:
    """Answer clubs not yet selected."""
    return F.array_sort(F.array_except(col(teams), col(selection)))


def wrong_teams(selection: str | Column, teams: str | Column) -> Column:
    """Selected clubs that are not in the answer."""
    return F.array_sort(F.array_except(col(selection), col(teams)))


def matched_teams(selection: str | Column, teams: str | Column) -> Column:
    """Selected clubs that are in the answer; its size is the score."""
    return F.array_sort(F.array_intersect(col(teams), col(selection)))


def verdict(selection: str | Column, teams: str | Column) -> Column:
    """Grade a normalised selection against sorted answer clubs.

    ``unknown_player`` when there is no answer, ``pending`` while the sizes
    differ (too few or too many clubs), else ``correct`` or ``wrong``.
    """
    sel, ans = col(selection), col(teams)
    return (F.when(ans.isNull(), F.lit("unknown_player"))
            .when(F.size(sel) != F.size(ans), F.lit("pending"))
            .when(sel == ans, F.lit("correct"))
            .otherwise(F.lit("wrong")))


def reveal_team(missing: str | Column, request_id: str | Column, seed: int) -> Column:
    """One club of ``missing`` chosen uniformly and reproducibly; null when none is missing.

    Each candidate gets a seeded hash of (seed, request, club) and the
    smallest wins, so every missing club is equally likely.
    """
    return F.array_min(F.transform(
        col(missing), lambda t: F.struct(draw_hash(F.lit(int(seed)), col(request_id), t).alias("h"),
                                         t.alias("team"))))["team"]


def hint_allowance(difficulty: str | Column) -> Column:
    """Hints per attempt for a difficulty; 0 for null or unknown values."""
    mapping = F.create_map(*[F.lit(x) for kv in HINT_ALLOWANCE.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(difficulty)), F.lit(0))


def format_game_date(date: str | Column) -> Column:
    """Date as shown on the quiz page, e.g. ``March 05, 2021``."""
    return F.date_format(col(date), "MMMM dd, yyyy")


def season_of_date(date: str | Column) -> Column:
    """Season a date belongs to: seasons run from July to June."""
    d = col(date)
    return (F.year(d) - F.when(F.month(d) < 7, 1).otherwise(0)).cast("int")


def club_key(team: str | Column) -> Column:
    """Club name with surrounding white space removed, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(col(team), r"(?U)^\s+|\s+$", ""))


def search_key_of(name: str | None) -> str | None:
    """The :func:`search_key` of one string."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def _search_key_udf(names: pd.Series) -> pd.Series:
    return names.map(search_key_of)


def search_key(name: str | Column) -> Column:
    """Accent-, case- and spacing-insensitive key of a name.

    Canonical decomposition, combining marks removed, lower case, outer white
    space trimmed and inner runs collapsed to one space.
    """
    return _search_key_udf(col(name))
