"""Text a quiz user sees, rendered for whole tables with built-in string functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import COMPETITION
from ..functions.ladder import LEVELS


def question_text(questions: DataFrame, sizes: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Heading and prompt of every issued question that has a player.

    ``questions`` carries ``session_id, attempt, difficulty, level, min_seasons,
    player_name, n_teams, number_of_seasons``; ``sizes`` is the per-level pool
    size table (30 rows, broadcast).
    """
    shown = F.broadcast(sizes.select("difficulty", "level", "displayed"))
    q = questions.where(F.col("player_name").isNotNull()).join(shown, ["difficulty", "level"], "left")
    heading = F.format_string("Round %d | careers of %d+ seasons | pool: %d",
                              F.col("level"), F.col("min_seasons"), F.col("displayed"))
    clubs = F.when(F.col("n_teams") == 1, F.lit("team")).otherwise(F.lit("teams"))
    prompt = F.concat(
        F.col("player_name"), F.lit(" | " + competition + " seasons: "),
        F.coalesce(F.col("number_of_seasons").cast("string"), F.lit("not recorded")),
        F.lit(" | to find: "), F.col("n_teams").cast("string"), F.lit(" "), clubs, F.lit(" in all"))
    return q.select("session_id", "attempt", "level", heading.alias("heading"), prompt.alias("prompt"))


def feedback_text(graded: DataFrame) -> DataFrame:
    """Score, wrong clubs and the message a user sees for every graded submission.

    ``out_of`` is the answer size, i.e. matched plus missing clubs.
    """
    known = F.col("verdict") != "unknown_player"
    wrong = F.col("verdict") == "wrong"
    correct = F.col("verdict") == "correct"
    out_of = F.when(known, F.size("matched") + F.size("missing"))
    wrong_list = F.when(wrong, F.array_join("wrong_teams", ", "))
    completed = correct & (F.col("level") == LEVELS)
    message = (F.when(completed, F.lit("Verdict: correct. All rounds are done; this run is completed."))
               .when(correct, F.lit("Verdict: correct. On to the next round."))
               .when(wrong, F.format_string(
                   "Verdict: wrong. Found %d of %d; not in this career: %s.",
                   F.col("score"), F.col("out_of"), F.col("wrong_list"))))
    return (graded
            .withColumn("score", F.when(known, F.col("score")))
            .withColumn("out_of", out_of)
            .withColumn("wrong_list", wrong_list)
            .withColumn("completed", F.coalesce(completed, F.lit(False)))
            .withColumn("message", message)
            .select("submission_id", "verdict", "score", "out_of", "wrong_list", "completed", "message"))
