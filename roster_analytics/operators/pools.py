"""Eligibility pools of every difficulty and level.

A player is in a level's pool when their largest season count reaches the
level's threshold.  The ladder is a fixed, tiny table (difficulties x levels),
so it is broadcast and joined with a range condition; the per-player maxima
are never shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import COMPETITION
from .sheet import player_maxima


def level_pools(df: DataFrame, ladder: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """One row per (difficulty, level, eligible player) with the player's maximum."""
    return pools_of(player_maxima(df, competition), ladder)


def pools_of(players: DataFrame, ladder: DataFrame) -> DataFrame:
    """:func:`level_pools` from players (``player_name``) with their ``max_seasons``."""
    lad = F.broadcast(ladder.select("difficulty", "level", "min_seasons"))
    return (players.join(lad, players["max_seasons"] >= lad["min_seasons"])
            .select("difficulty", "level", "player_name", "max_seasons"))


def pool_sizes(df: DataFrame, ladder: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Per ladder row: ``pool_size``, the ``displayed`` count and the ``remaining`` players.

    ``displayed`` is the pool size at level 1 and ``pool_size - level`` later,
    as the quiz page shows it (it can be negative); ``remaining`` is what is
    really left after ``level - 1`` earlier draws.
    """
    return pool_sizes_of(player_maxima(df, competition), ladder)


def pool_sizes_of(players: DataFrame, ladder: DataFrame) -> DataFrame:
    """:func:`pool_sizes` from players with their ``max_seasons``.

    Sizes come from a histogram of the maxima, which has one row per distinct maximum.
    """
    histogram = players.groupBy("max_seasons").agg(F.count(F.lit(1)).alias("players"))
    lad = ladder.select("difficulty", "level", "min_seasons")
    # Inner range join with the fixed ladder broadcast; the left join back to
    # the ladder (both sides at most one row per ladder entry) keeps empty pools.
    reached = (histogram.join(F.broadcast(lad), histogram["max_seasons"] >= lad["min_seasons"])
               .groupBy("difficulty", "level").agg(F.sum("players").alias("_n")))
    sizes = (lad.join(reached, ["difficulty", "level"], "left")
             .select("difficulty", "level", "min_seasons",
                     F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("pool_size")))
    level = F.col("level").cast("long")
    return sizes.select(
        "difficulty", "level", "min_seasons", "pool_size",
        F.when(F.col("level") == 1, F.col("pool_size")).otherwise(F.col("pool_size") - level).alias("displayed"),
        F.greatest(F.col("pool_size") - level + 1, F.lit(0).cast("long")).alias("remaining"))
