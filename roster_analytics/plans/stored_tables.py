"""Jobs that ingest tables into storage and keep derived tables fresh.

Ingestion reads with the declared schema (a type mismatch fails the read),
sets aside rows that cannot be used and stores the rest; keyed tables are
merged by their id so a rerun adds nothing.  Derived quiz tables are stored
with their build time and rebuilt only when stale or forced.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import COMPETITION
from ..functions.columns import club_key
from ..functions.ladder import DIFFICULTIES, LEVELS, level_ladder
from ..operators import feed as feed_ops, grading, pools, sheet
from ..session import new_run_dir
from ..sources import tables
from ..sources.store import TableStore
from .appearance_feed import BUILD_QUIZ_SHEET_SQL
from .quiz_play import attempt_difficulty
from .quiz_sheet import ANSWER_KEY_CTES, CLUB_CANONICAL_NAMES_SQL, club_canonical_names, sheet_namesake_collisions

LOG_KINDS = ("set_difficulty", "hint", "correct", "wrong", "replay")

LOAD_QUIZ_SHEET_SQL = """
SELECT player_name, team_name, competition_name, game_date, number_of_seasons
FROM quiz_appearances WHERE player_name IS NOT NULL AND competition_name IS NOT NULL"""

LOAD_SUBMISSIONS_SQL = """
WITH subs AS (SELECT DISTINCT ON (submission_id) * FROM answer_submissions ORDER BY submission_id),
known AS (SELECT DISTINCT session_id, attempt FROM quiz_sessions)
SELECT s.submission_id, s.session_id, s.attempt, s.level, s.player_name, s.selection, s.ts, s.received_at,
       coalesce(s.level BETWEEN 1 AND 10 AND k.session_id IS NOT NULL, false) AS valid
FROM subs s LEFT JOIN known k USING (session_id, attempt)"""

LOAD_PLAY_LOG_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM play_log ORDER BY event_id)
SELECT event_id, session_id, ts, kind, difficulty, n_missing, received_at,
       coalesce(kind IN ('set_difficulty', 'hint', 'correct', 'wrong', 'replay')
                AND ((kind = 'set_difficulty') = (difficulty IS NOT NULL))
                AND (kind <> 'set_difficulty' OR difficulty IN ('Easy', 'Normal', 'Hard'))
                AND ((kind = 'hint') = (n_missing IS NOT NULL))
                AND (kind <> 'hint' OR n_missing >= 0), false) AS valid
FROM ev"""


# The answer key's own SQL, over a sheet built from the feed with one name per club.
PUBLISH_ANSWER_KEY_SQL = ("WITH canonical AS (" + CLUB_CANONICAL_NAMES_SQL + "), built AS (" + BUILD_QUIZ_SHEET_SQL + """),
quiz_appearances AS (SELECT b.* REPLACE (c.canonical_name AS team_name) FROM built b LEFT JOIN canonical c USING (team_name)), """
                          + ANSWER_KEY_CTES + " SELECT player_name, teams, n_teams, number_of_seasons FROM answer_key")


HOLD_BACK_QUESTIONS_SQL = "WITH " + ANSWER_KEY_CTES + r""",
mixed AS (
  SELECT player_name FROM quiz_players WHERE player_name = raw_name GROUP BY player_name HAVING count(DISTINCT player_id) > 1
), judged AS (
  SELECT player_name, list_filter([
      CASE WHEN player_name IN (FROM mixed) THEN 'mixed_namesakes' END,
      CASE WHEN n_teams = 0 THEN 'no_club' END,
      CASE WHEN number_of_seasons IS NULL THEN 'no_season_count' END,
      CASE WHEN len(list_distinct(list_transform(teams, lambda t: lower(regexp_replace(t, '^\s+|\s+$', '', 'g'))))) < n_teams THEN 'split_club' END],
    lambda reason: reason IS NOT NULL) AS reasons
  FROM answer_key WHERE max_seasons >= 1
)
SELECT player_name, reasons FROM judged WHERE len(reasons) > 0"""


def _store(spark: SparkSession, job: str, store_dir: str | None) -> TableStore:
    return TableStore(spark, store_dir or new_run_dir(spark, job))


def load_quiz_sheet(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store usable quiz-sheet rows partitioned by competition; quarantine the rest.

    Usable rows keep their repeats (the quiz jobs ignore them); rows without a
    player or competition go to the quarantine with the first missing field.
    """
    store = _store(spark, "load_quiz_sheet", store_dir)
    rows = tables.quiz_sheet(spark, data_dir)
    reason = (F.when(F.col("player_name").isNull(), F.lit("player_name"))
              .when(F.col("competition_name").isNull(), F.lit("competition_name")))
    store.write("quiz_sheet_quarantine", rows.withColumn("reason", reason).where(F.col("reason").isNotNull()))
    usable = rows.where(F.col("player_name").isNotNull() & F.col("competition_name").isNotNull())
    # The folder names carry a copy: read back from a path, an empty or all-digits name would change.
    stored = store.write("quiz_sheet", usable.withColumn("competition_folder", F.col("competition_name")),
                         partition_by=["competition_folder"])
    return stored.select(*rows.columns)


def load_submissions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge distinct submissions into the stored table, marking invalid ones.

    A rerun judges a submission anew: its session may have arrived since.
    """
    store = _store(spark, "load_submissions", store_dir)
    subs = grading.distinct_submissions(tables.submissions(spark, data_dir))
    known = attempt_difficulty(tables.sessions(spark, data_dir)).select(
        "session_id", "attempt", F.lit(True).alias("_known"))
    checked = (subs.join(known, ["session_id", "attempt"], "left")
               .withColumn("valid", F.coalesce(F.col("level").between(1, LEVELS) & F.col("_known"), F.lit(False)))
               .select(*subs.columns, "valid"))
    return store.merge("submissions", checked, ["submission_id"], ["received_at"]).select(*checked.columns)


def load_play_log(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge distinct logged actions into the stored log, marking invalid ones."""
    store = _store(spark, "load_play_log", store_dir)
    log = tables.play_log(spark, data_dir).distinct()
    kind, diff, n = F.col("kind"), F.col("difficulty"), F.col("n_missing")
    setting, hint = kind == "set_difficulty", kind == "hint"
    valid = (kind.isin(*LOG_KINDS) & (setting == diff.isNotNull()) & (~setting | diff.isin(*DIFFICULTIES))
             & (hint == n.isNotNull()) & (~hint | (n >= 0)))
    checked = log.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return store.merge("play_log", checked, ["event_id"], ["received_at"]).select(*checked.columns)


def _derived_results(spark: SparkSession, competition: str):
    return {
        "latest_game_date": lambda s: sheet.latest_game_date(s, competition),
        "team_options": sheet.team_domain,
        "player_answer_key": lambda s: sheet.answer_key(s, competition),
        "level_pool_sizes": lambda s: pools.pool_sizes(s, level_ladder(spark), competition),
    }


def refresh_quiz_tables(spark: SparkSession, data_dir: str, max_age_s: int = 1200, force: bool = False,
                        store_dir: str | None = None, competition: str = COMPETITION) -> DataFrame:
    """Rebuild stored quiz results that are missing, older than ``max_age_s`` or forced.

    Returns one row per stored result with whether it was rebuilt, its row
    count and its build time.  Each rebuild is a new atomic version.
    """
    store = _store(spark, "refresh_quiz_tables", store_dir)
    rows = tables.quiz_sheet(spark, data_dir)
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    report = []
    for name, build in _derived_results(spark, competition).items():
        built = store.built_at(name)
        stale = force or built is None or (now - built).total_seconds() > max_age_s
        if stale:
            store.write(name, build(rows))
        report.append((name, stale, store.read(name).count(), store.built_at(name)))
    return spark.createDataFrame(report, "result_name string, rebuilt boolean, row_count long, "
                                         "built_at timestamp_ntz")


def publish_answer_key(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       competition: str = COMPETITION) -> DataFrame:
    """The whole way from the raw feed to the answer sheet, with each club under one name; returns the answers.

    The quiz sheet with merged club names and the answers made from it are published together as ``quiz``.
    A run that fails halfway leaves the pair published before in place.
    """
    store = _store(spark, "publish_answer_key", store_dir)
    names = club_canonical_names(spark, data_dir).select("team_name", "canonical_name")
    feed = tables.feed(spark, data_dir)
    current = feed_ops.current_appearances(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = (feed_ops.build_quiz_sheet(feed, current).join(names, "team_name", "left")
                  .select("player_name", F.col("canonical_name").alias("team_name"), "competition_name", "game_date", "number_of_seasons"))
        paths = {"sheet": store.stage("quiz_sheet", merged)}
    finally:
        current.unpersist()
    paths["answers"] = store.stage("quiz_answers", sheet.answer_key(spark.read.parquet(paths["sheet"]), competition))
    return store.switch("quiz", paths)["answers"]


def hold_back_questions(spark: SparkSession, data_dir: str, store_dir: str | None = None, competition: str = COMPETITION) -> DataFrame:
    """Players whose question nobody can answer fairly, with the reasons; the quiz sheet is published without them.

    Published together as ``quiz``: ``held_back`` (the result), ``sheet`` (all rows but theirs in the competition)
    and ``empty_levels``, the difficulties and levels that have no player left to draw from that sheet.
    """
    store = _store(spark, "hold_back_questions", store_dir)
    rows = tables.quiz_sheet(spark, data_dir)
    mixed = sheet_namesake_collisions(spark, data_dir).select("player_name", F.lit(True).alias("_mixed"))
    candidates = (sheet.player_aggregates(sheet.in_competition(rows, competition).where(F.col("player_name").isNotNull()), ["player_name"])
                  .where("max_seasons >= 1").join(mixed, "player_name", "left"))
    clubs = F.array_distinct(F.transform("teams", club_key))
    reasons = F.array_compact(F.array(
        F.when(F.col("_mixed"), F.lit("mixed_namesakes")), F.when(F.col("n_teams") == 0, F.lit("no_club")),
        F.when(F.col("number_of_seasons").isNull(), F.lit("no_season_count")), F.when(F.size(clubs) < F.col("n_teams"), F.lit("split_club"))))
    paths = {"held_back": store.stage("held_back", candidates.select("player_name", reasons.alias("reasons")).where(F.size("reasons") > 0))}
    held = spark.read.parquet(paths["held_back"]).select("player_name", F.lit(competition).alias("competition_name"))
    paths["sheet"] = store.stage("quiz_sheet", rows.join(held, ["player_name", "competition_name"], "left_anti").select(*rows.columns))
    sizes = pools.pool_sizes(spark.read.parquet(paths["sheet"]), level_ladder(spark), competition)
    paths["empty_levels"] = store.stage("empty_levels", sizes.where("remaining = 0").select("difficulty", "level", "min_seasons", "pool_size"))
    return store.switch("quiz", paths)["held_back"]


def update_answer_key(store: TableStore, batch: DataFrame, batch_id: int,
                      competition: str = COMPETITION) -> DataFrame:
    """Merge one batch of new quiz-sheet rows into the stored answer key.

    The batch is appended to the stored rows (a batch id that is stored
    already is not stored again), then only the players it touches are
    recomputed from all their stored rows and replaced; other players keep
    their stored row.  Batches may arrive in any order and more than once.
    """
    store.write_batch("received_sheet_rows", batch, batch_id)
    touched = (sheet.in_competition(batch, competition).where(F.col("player_name").isNotNull())
               .select("player_name").distinct())
    received = store.read_batches("received_sheet_rows").join(touched, "player_name", "left_semi")
    return store.merge("answer_key", sheet.answer_key(received, competition), ["player_name"])
