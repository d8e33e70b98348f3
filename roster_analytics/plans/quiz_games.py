"""Jobs over whole games: the leaderboard, games to go on with after a restart, and how hard a new difficulty would be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import COMPETITION
from ..functions.columns import hint_allowance, normalised_selection, ntz_micros
from ..functions.ladder import LEVELS, level_ladder
from ..operators import grading, progress, sheet
from ..operators.ordering import with_place
from ..sources import tables
from ..sources.store import latest_per_key
from .quiz_play import ATTEMPT_PROGRESS_CTES, GRADED_CTES, graded_submissions, player_question_stats

LEADERBOARD_SQL = "WITH " + ATTEMPT_PROGRESS_CTES + """,
timed AS (
  SELECT s.difficulty, p.session_id, p.attempt, p.levels_passed, date_diff('microsecond', s.started_at, max(l.ts)) AS micros
  FROM attempt_progress p
  JOIN (SELECT DISTINCT session_id, attempt, difficulty, started_at FROM quiz_sessions WHERE difficulty IS NOT NULL) s USING (session_id, attempt)
  JOIN latest l ON l.session_id = p.session_id AND l.attempt = p.attempt AND l.level BETWEEN 1 AND p.levels_passed
  GROUP BY s.difficulty, p.session_id, p.attempt, p.levels_passed, s.started_at
), best AS (
  SELECT DISTINCT ON (difficulty, session_id) * FROM timed ORDER BY difficulty, session_id, levels_passed DESC, micros, attempt
)
SELECT difficulty, session_id, attempt, levels_passed, micros / 1e6 AS seconds,
       rank() OVER (PARTITION BY difficulty ORDER BY levels_passed DESC, micros) AS place
FROM best"""

RESUME_SESSIONS_SQL = "WITH " + ATTEMPT_PROGRESS_CTES + """,
last_attempts AS (
  SELECT DISTINCT ON (session_id) session_id, attempt, difficulty FROM quiz_sessions ORDER BY session_id, attempt DESC
), standing AS (
  SELECT a.*, CAST(coalesce(p.levels_passed, 0) + 1 AS INTEGER) AS level
  FROM last_attempts a LEFT JOIN attempt_progress p USING (session_id, attempt) WHERE coalesce(p.status, 'open') = 'open'
), picked AS (
  SELECT DISTINCT ON (session_id, attempt, level) session_id, attempt, level, sel
  FROM norm ORDER BY session_id, attempt, level, ts DESC, submission_id DESC
), requests AS (
  SELECT DISTINCT ON (r.session_id, r.attempt) r.session_id, r.attempt,
         coalesce(r.hints_left, 0) - CASE WHEN r.hints_left > 0 AND len(list_filter(k.teams, lambda t: NOT list_contains(
           coalesce(r.selection, []::VARCHAR[]), t))) > 0 THEN 1 ELSE 0 END AS hints_after
  FROM hint_requests r LEFT JOIN answer_key k USING (player_name) ORDER BY r.session_id, r.attempt, r.ts DESC, r.request_id DESC
)
SELECT s.session_id, s.attempt, s.difficulty, s.level, q.player_name, coalesce(c.sel, []::VARCHAR[]) AS selection,
       CAST(coalesce(r.hints_after, CASE s.difficulty WHEN 'Easy' THEN 3 WHEN 'Normal' THEN 2 WHEN 'Hard' THEN 1 ELSE 0 END) AS INTEGER) AS hints_left
FROM standing s
LEFT JOIN (SELECT DISTINCT session_id, attempt, level, player_name FROM issued_questions) q USING (session_id, attempt, level)
LEFT JOIN picked c USING (session_id, attempt, level)
LEFT JOIN requests r USING (session_id, attempt)"""

DIFFICULTY_FORECAST_SQL = "WITH " + GRADED_CTES + """,
rates AS (
  SELECT player_name, count(*) FILTER (WHERE verdict = 'correct') / count(*) AS rate
  FROM latest WHERE verdict IN ('correct', 'wrong') GROUP BY player_name
), pools AS (
  SELECT n, count(player_name) AS players, avg(rate) AS chance
  FROM range(1, 21) t(n) LEFT JOIN (SELECT * FROM answer_key LEFT JOIN rates USING (player_name)) ON max_seasons >= n GROUP BY n
)
SELECT CAST(s AS INTEGER) AS start_seasons, max(players) FILTER (WHERE n = s) AS first_pool,
       CASE WHEN count(chance) = 10 THEN product(chance) END AS completion_chance
FROM range(10, 21) g(s) JOIN pools ON n BETWEEN s - 9 AND s GROUP BY s"""


def leaderboard(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Each session's best attempt per difficulty, ranked by levels passed, then by the time they took.

    The time runs from the start of the attempt to the last answer that counts.  Equal results share a place.
    """
    passed = progress.attempt_levels(graded_submissions(spark, data_dir, competition), "ts").where("levels_passed > 0")
    finished = F.array_max(F.transform(F.sequence(F.lit(1), "levels_passed"), lambda level: F.element_at("levels", level)["ts"]))
    starts = (tables.sessions(spark, data_dir).where(F.col("difficulty").isNotNull())
              .select("session_id", "attempt", "difficulty", "started_at").distinct())
    result = F.struct((-F.col("levels_passed")).alias("_behind"), (ntz_micros(finished) - ntz_micros("started_at")).alias("_micros"), "attempt")
    best = passed.join(starts, ["session_id", "attempt"]).groupBy("difficulty", "session_id").agg(F.min(result).alias("best"))
    return (with_place(best.select("difficulty", "session_id", "best.*"), ["difficulty"], ["_behind", "_micros"], ["session_id"])
            .select("difficulty", "session_id", "attempt", (-F.col("_behind")).alias("levels_passed"),
                    (F.col("_micros") / 1e6).alias("seconds"), "place"))


def resume_sessions(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Where every session whose last attempt is unfinished goes on: level, player, clubs selected and hints left.

    Clubs come from the latest submission for that level, whatever player it names; hints from the latest request.
    """
    attempt, level = ["session_id", "attempt"], ["session_id", "attempt", "level"]
    key = sheet.answer_key(tables.quiz_sheet(spark, data_dir), competition)
    last = (tables.sessions(spark, data_dir).groupBy("session_id").agg(F.max(F.struct("attempt", "difficulty")).alias("last"))
            .select("session_id", "last.*"))
    graded = grading.grade_rows(grading.distinct_submissions(tables.submissions(spark, data_dir)), key)
    requests = grading.apply_hints(latest_per_key(tables.hint_requests(spark, data_dir), attempt, ["ts", "request_id"]), key)
    questions = tables.issued_questions(spark, data_dir).select(*level, "player_name").distinct()
    return (last.join(progress.attempt_levels(graded, "selection"), attempt, "left")
            .where(F.coalesce("status", F.lit("open")) == "open")
            .withColumn("level", F.coalesce(F.col("levels_passed") + 1, F.lit(1)))
            .join(questions, level, "left")
            .join(requests.select(*attempt, "hints_after"), attempt, "left")
            .select(*attempt, "difficulty", "level", "player_name",
                    normalised_selection(F.try_element_at("levels", F.col("level"))["selection"]).alias("selection"),
                    F.coalesce("hints_after", hint_allowance("difficulty")).alias("hints_left")))


def difficulty_forecast(spark: SparkSession, data_dir: str, highest: int = 20, competition: str = COMPETITION) -> DataFrame:
    """Size of the first pool and chance to complete a game, for every season threshold it could start at.

    A level's chance is the mean share of right answers over the players of its pool that were ever answered, and a
    game's chance the product of its levels'; it is null if nobody in some pool was.
    """
    answered = F.col("correct") + F.col("wrong")
    rates = player_question_stats(spark, data_dir, competition).where(answered > 0).select("player_name", (F.col("correct") / answered).alias("rate"))
    players = sheet.player_maxima(tables.quiz_sheet(spark, data_dir), competition).join(rates, "player_name", "left")
    # One row per season count.
    counts = players.groupBy("max_seasons").agg(F.count("*").alias("players"), F.count("rate").alias("rated"), F.sum("rate").alias("rates"))
    ladder = level_ladder(spark, {str(start): start for start in range(LEVELS, highest + 1)})
    pools = (F.broadcast(ladder).join(counts, F.col("max_seasons") >= F.col("min_seasons")).groupBy("difficulty", "level")
             .agg(F.sum("players").alias("players"), (F.sum("rates") / F.sum("rated")).alias("chance")))
    return (ladder.join(pools, ["difficulty", "level"], "left").groupBy(F.col("difficulty").cast("int").alias("start_seasons"))
            .agg(F.coalesce(F.max(F.when(F.col("level") == 1, F.col("players"))), F.lit(0)).cast("bigint").alias("first_pool"),
                 F.when(F.count("chance") == LEVELS, F.product("chance")).alias("completion_chance")))
