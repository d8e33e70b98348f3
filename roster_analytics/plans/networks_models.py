"""Network and model jobs: club components, degrees of separation, transfer ranks and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import COMPETITION
from ..operators import careers, graph, models, sheet
from ..session import ensure_checkpoint_dir
from ..sources import tables
from .quiz_play import graded_submissions, counted_submissions, attempt_difficulty


def club_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs grouped into components linked by shared players."""
    return graph.club_components(tables.feed(spark, data_dir))


def player_separation(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Teammate steps from a chosen player (default: the smallest id) to every reachable player."""
    return graph.player_separation(tables.feed(spark, data_dir), source)


def club_transfer_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Club importance in the transfer network: a damped walk over player moves."""
    ensure_checkpoint_dir(spark)
    stints = careers.club_stints(tables.feed(spark, data_dir)).checkpoint()
    nodes = stints.select("team_name").distinct()
    edges = careers.club_transfers(stints).select("from_team", "to_team", F.col("moves").cast("double").alias("weight"))
    return graph.walk_rank(nodes, edges, damping)


def answer_training_rows(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Counted submission per (session, attempt, level) with y = 1 correct, 0 wrong."""
    latest = counted_submissions(graded_submissions(spark, data_dir, competition))
    return (latest.where(F.col("verdict").isin("correct", "wrong"))
            .withColumn("y", (F.col("verdict") == "correct").cast("int")))


def player_difficulty_model(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Per quiz player: estimated difficulty, fitted jointly with session ability."""
    return models.player_difficulty_model(answer_training_rows(spark, data_dir, competition))


def correct_answer_model(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Logistic weights of answering correctly from level, difficulty, clubs and seasons."""
    rows = answer_training_rows(spark, data_dir, competition)
    diff = attempt_difficulty(tables.sessions(spark, data_dir)).where(F.col("difficulty").isNotNull())
    key = sheet.answer_key(tables.quiz_sheet(spark, data_dir), competition)
    training = (rows.join(diff, ["session_id", "attempt"])
                .join(key.select("player_name", "n_teams", "number_of_seasons"), "player_name", "left"))
    return models.correct_answer_model(training)


def career_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Typical career shapes: each player's cluster over length, clubs, competitions, games and minutes."""
    return models.career_clusters(careers.career_summary(tables.feed(spark, data_dir)), k)
