"""Grading recorded selections and serving hint requests in bulk.

A selection is compared with the answer as a set: click order, repeated and
null elements never matter.  A selection of another size than the answer is
``pending`` (too few or too many clubs), equal sets are ``correct`` and other
selections of the right size are ``wrong``.  A name that is not in the
answer key grades as ``unknown_player``.

The answer key has one row per player, so joining it to billions of
submissions is a plain equi-join on ``player_name``; adaptive execution
broadcasts it when its measured size allows and splits skewed names otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (matched_teams, missing_teams, normalised_selection, reveal_team,
                                 verdict, wrong_teams)

GRADED_COLUMNS = ["submission_id", "session_id", "attempt", "level", "player_name", "ts",
                  "verdict", "matched", "wrong_teams", "missing", "score"]


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission id.

    Repeated deliveries of a submission id are identical rows, so a hash
    ``distinct`` over the whole row removes them (a key-based
    ``dropDuplicates`` would need sort-based aggregation for array columns).
    """
    return submissions.distinct()


def attach_answers(rows: DataFrame, key: DataFrame) -> DataFrame:
    """Add the answer clubs (``_teams``) of each row's player; null for unknown names."""
    return rows.join(key.select("player_name", F.col("teams").alias("_teams")), "player_name", "left")


def grade_rows(rows: DataFrame, key: DataFrame) -> DataFrame:
    """Grade rows that carry ``selection`` and ``player_name``; keeps the row's columns."""
    joined = attach_answers(rows.withColumn("_sel", normalised_selection("selection")), key)
    known = F.col("_teams").isNotNull()
    matched = matched_teams("_sel", "_teams")
    return (joined
            .withColumn("verdict", verdict("_sel", "_teams"))
            .withColumn("matched", F.when(known, matched))
            .withColumn("wrong_teams", F.when(known, wrong_teams("_sel", "_teams")))
            .withColumn("missing", F.when(known, missing_teams("_sel", "_teams")))
            .withColumn("score", F.when(known, F.size(matched)))
            .drop("_sel", "_teams"))


def grade(submissions: DataFrame, key: DataFrame) -> DataFrame:
    """Grade every distinct submission, with matched, wrong and missing clubs and the score."""
    return grade_rows(distinct_submissions(submissions), key).select(*GRADED_COLUMNS)


def merge_clubs(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``rows`` with each club in an array column replaced by its ``canonical_name``, without repeats and in order.

    ``names`` has one row per ``team_name``; clubs that it lacks stay.  Only rows that hold a club to be renamed are
    joined, club by club; ``rows`` need a unique first column.
    """
    key = rows.columns[0]
    renamed = names.where("team_name <> canonical_name").select(F.col("team_name").alias("_club"), "canonical_name")
    clubs = rows.select(key, F.explode(column).alias("_club")).join(renamed, "_club").groupBy(key).agg(
        F.collect_list("_club").alias("_from"), F.collect_list("canonical_name").alias("_to"))
    kept = F.array_union(F.array_except(column, "_from"), F.col("_to"))
    return (rows.join(clubs, key, "left").withColumn(column, F.array_sort(F.when(F.col("_from").isNull(), F.col(column)).otherwise(kept)))
            .drop("_from", "_to"))


def apply_hints(requests: DataFrame, key: DataFrame, seed: int = 0) -> DataFrame:
    """Serve hint requests: reveal one missing club when the budget allows.

    A request is granted when the player is known, hints are left (null
    counts as 0) and some answer club is not selected yet.  The revealed club
    is the missing club with the smallest seeded hash, so each missing club is
    equally likely and the pick is reproducible.  Wrong picks stay in the
    selection, so a hint can complete a selection that then grades ``wrong``.
    """
    rows = attach_answers(requests.withColumn("_sel", normalised_selection("selection")), key)
    hints = F.coalesce(F.col("hints_left"), F.lit(0))
    missing = missing_teams("_sel", "_teams")
    granted = F.col("_teams").isNotNull() & (hints > 0) & (F.size(missing) > 0)
    pick = reveal_team(missing, "request_id", seed)
    out = (rows
           .withColumn("granted", F.coalesce(granted, F.lit(False)))
           .withColumn("revealed_team", F.when(F.col("granted"), pick))
           .withColumn("new_selection", F.when(
               F.col("granted"), F.array_sort(F.array_union("_sel", F.array("revealed_team"))))
               .otherwise(F.col("_sel")))
           .withColumn("hints_after", F.when(F.col("granted"), hints - 1).otherwise(hints))
           .withColumn("verdict", verdict("new_selection", "_teams")))
    return out.select("request_id", "session_id", "granted", "revealed_team", "new_selection",
                      "hints_after", "verdict", "attempt", "level", "player_name")
