"""The difficulty ladder: the season threshold of every level.

A level's threshold is ``start + 1 - level``, so thresholds fall by one per
level and every level's pool contains the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Season threshold of level 1 for each difficulty.
LEVEL_ONE_THRESHOLD = {"Easy": 17, "Normal": 14, "Hard": 10}
LEVELS = 10
DIFFICULTIES = tuple(LEVEL_ONE_THRESHOLD)


def level_ladder(spark: SparkSession, starts: dict | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per (difficulty, level) with its ``min_seasons``.

    The table has ``len(starts) * levels`` rows whatever the data size, so it
    is always safe to broadcast.  It is built from literals on the JVM side,
    with no Python data shipped to executors.
    """
    starts = starts or LEVEL_ONE_THRESHOLD
    entries = F.array(*[F.struct(F.lit(d).alias("difficulty"), F.lit(int(s)).alias("start"))
                        for d, s in starts.items()])
    return (spark.range(1)
            .select(F.inline(entries))
            .select("difficulty", "start", F.explode(F.sequence(F.lit(1), F.lit(levels))).alias("level"))
            .select("difficulty", "level", (F.col("start") + 1 - F.col("level")).alias("min_seasons")))


def is_quiz_difficulty(difficulty) -> "F.Column":
    return F.col(difficulty).isin(*DIFFICULTIES) if isinstance(difficulty, str) else difficulty.isin(*DIFFICULTIES)
