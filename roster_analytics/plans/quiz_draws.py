"""Jobs that draw: question sets, the daily challenge and review samples.

All draws are seeded and reproducible for the same input, whatever the
partitioning.  Issued questions are stored so that later grading and checks
use the same draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import COMPETITION
from ..functions.ladder import LEVELS, level_ladder
from ..operators import pools, sampling, text
from ..session import new_run_dir
from ..sources import tables
from ..sources.store import TableStore
from .quiz_play import attempt_difficulty

DEFAULT_SEED = 42


def issued_questions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, competition: str = COMPETITION,
                     players: DataFrame | None = None) -> DataFrame:
    """Draw the questions of every session attempt (not stored).

    ``players`` may pass the numbered players when the caller already has them.
    """
    if players is None:
        players = sampling.numbered_players(tables.quiz_sheet(spark, data_dir), competition)
    return sampling.draw_questions(tables.sessions(spark, data_dir), players, level_ladder(spark), seed, LEVELS)


def issue_questions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    store_dir: str | None = None, competition: str = COMPETITION) -> DataFrame:
    """Draw ten different players for every attempt, attach their answers and store the draw."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "issue_questions"))
    return store.write("issued_questions", issued_questions(spark, data_dir, seed, competition))


def question_text(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                  competition: str = COMPETITION) -> DataFrame:
    """Heading and prompt of every issued question."""
    players = sampling.numbered_players(tables.quiz_sheet(spark, data_dir), competition)
    return text.question_text(issued_questions(spark, data_dir, seed, competition, players),
                              pools.pool_sizes_of(players, level_ladder(spark)), competition)


def daily_challenge_draw(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         challenge_date: str = "2026-01-01", competition: str = COMPETITION) -> DataFrame:
    """One shared challenge player per difficulty and level for a date; empty pools have none."""
    day = F.lit(challenge_date).cast("date")
    candidates = pools.level_pools(tables.quiz_sheet(spark, data_dir), level_ladder(spark), competition)
    return (sampling.draw_player(candidates, ["difficulty", "level"], seed, salt=[day.cast("string")])
            .select(day.alias("challenge_date"), "difficulty", F.col("level").cast("int"), "player_name"))


def sampled_submission_review(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                              per_difficulty: int = 100) -> DataFrame:
    """A uniform sample of submissions per difficulty for manual review."""
    subs = tables.submissions(spark, data_dir).select("submission_id", "session_id", "attempt", "level", "player_name").distinct()
    diff = attempt_difficulty(tables.sessions(spark, data_dir)).where(F.col("difficulty").isNotNull())
    candidates = subs.join(diff, ["session_id", "attempt"]).select(
        "submission_id", "difficulty", "session_id", "level", "player_name")
    return sampling.sample_per_group(candidates, "difficulty", per_difficulty, seed, "submission_id")


def draw_uniformity_check(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                          competition: str = COMPETITION) -> DataFrame:
    """Chi-square test per (difficulty, level) that issued players are uniform over what was left.

    Given an attempt's earlier picks, each unused pool player has chance
    ``1 / remaining`` at a level, so a player's expected count is
    ``(attempts at the level - attempts that already used them) / remaining``.
    ``z_score`` is the Wilson-Hilferty normal approximation of the statistic;
    ``uniform`` is false when it exceeds 3.5 (p < 0.0003).
    """
    players, ladder = sampling.numbered_players(tables.quiz_sheet(spark, data_dir), competition), level_ladder(spark)
    issued = issued_questions(spark, data_dir, seed, competition, players).where(F.col("player_name").isNotNull())
    sizes = F.broadcast(pools.pool_sizes_of(players, ladder)
                        .select("difficulty", "level", "pool_size", "remaining"))
    attempts = issued.groupBy("difficulty", "level").agg(F.count(F.lit(1)).alias("attempts"))
    observed = issued.groupBy("difficulty", "level", "player_name").agg(F.count(F.lit(1)).alias("observed"))
    # Each attempt holds at most one pick per level, so the per-attempt list is
    # bounded by the ladder length.
    picks = (issued.groupBy("session_id", "attempt", "difficulty")
             .agg(F.collect_list(F.struct("level", "player_name")).alias("_picks")))
    earlier = (picks.select("difficulty", "_picks", F.explode("_picks").alias("_now"))
               .select("difficulty", F.col("_now.level").alias("level"),
                       F.explode(F.filter("_picks", lambda p: p["level"] < F.col("_now.level"))).alias("_before"))
               .groupBy("difficulty", "level", F.col("_before.player_name").alias("player_name"))
               .agg(F.count(F.lit(1)).alias("used_before")))
    cells = (pools.pools_of(players, ladder).select("difficulty", "level", "player_name")
             .join(F.broadcast(attempts), ["difficulty", "level"])
             .join(sizes, ["difficulty", "level"])
             .join(observed, ["difficulty", "level", "player_name"], "left")
             .join(earlier, ["difficulty", "level", "player_name"], "left")
             .select("difficulty", "level", "attempts", "pool_size",
                     F.coalesce("observed", F.lit(0)).alias("o"),
                     ((F.col("attempts") - F.coalesce("used_before", F.lit(0))) / F.col("remaining")).alias("e")))
    stats = (cells.where(F.col("e") > 0)
             .groupBy("difficulty", "level", "attempts", "pool_size")
             .agg(F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("chi_square"),
                  (F.count(F.lit(1)) - 1).alias("dof")))
    k = F.col("dof").cast("double")
    z = ((F.col("chi_square") / k) ** (1.0 / 3) - (1 - 2 / (9 * k))) / F.sqrt(2 / (9 * k))
    return (stats.withColumn("z_score", F.when(F.col("dof") > 0, z))
            .withColumn("uniform", F.coalesce(F.col("z_score") <= 3.5, F.lit(True))))
