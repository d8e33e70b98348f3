"""Streaming jobs: each runs its stream over everything available and returns the sink.

The jobs start their query with ``trigger(availableNow=True)``, wait for it
and read back what the sink holds.  Given the same ``store_dir`` a later run
resumes from the checkpoint and processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import COMPETITION
from ..operators import grading, sheet
from ..session import new_run_dir
from ..sources import tables
from ..sources.store import TableStore
from ..streaming import queries
from ..streaming.sources import read_stream
from .quiz_play import LEDGER_CTES, daily_counts

SESSION_VISITS_STREAM_SQL = "WITH " + LEDGER_CTES + """,
gaps AS (
  SELECT *, coalesce(date_diff('microsecond', lag(ts) OVER (PARTITION BY session_id ORDER BY ts, event_id), ts) > 120000000, true) AS starts
  FROM ledger
), numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (PARTITION BY session_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS visit
  FROM gaps
)
SELECT session_id, visit, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events, count(*) FILTER (WHERE kind = 'correct') AS correct,
       count(*) FILTER (WHERE kind = 'wrong') AS wrong, count(*) FILTER (WHERE granted) AS hints_granted
FROM numbered GROUP BY session_id, visit"""


def _run(query) -> None:
    query.awaitTermination()


def _setup(spark: SparkSession, job: str, store_dir: str | None) -> tuple[str, TableStore]:
    root = store_dir or new_run_dir(spark, job)
    return root, TableStore(spark, root)


def _stored_key(spark: SparkSession, data_dir: str, store: TableStore, competition: str) -> DataFrame:
    return store.write("answer_key", sheet.answer_key(tables.quiz_sheet(spark, data_dir), competition))


def grade_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                 max_files_per_trigger: int | None = None, competition: str = COMPETITION) -> DataFrame:
    """Grade submissions as they arrive and append verdicts to a Parquet sink."""
    root, store = _setup(spark, "grade_stream", store_dir)
    key = _stored_key(spark, data_dir, store, competition)
    subs = read_stream(spark, data_dir, "answer_submissions", max_files_per_trigger)
    _run(queries.grade_stream(subs, key, f"{root}/graded", f"{root}/_checkpoints/graded"))
    return spark.read.parquet(f"{root}/graded")


def session_state_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                         max_files_per_trigger: int | None = None, idle_timeout: str | None = None,
                         segment_seconds: int = 3600) -> DataFrame:
    """Attempt, difficulty and hint budget per logged action, kept current as actions stream in.

    ``idle_timeout`` (for example ``"2 hours"``) ends the state of sessions that stay idle for so long.
    """
    root, store = _setup(spark, "session_state_stream", store_dir)
    log = read_stream(spark, data_dir, "play_log", max_files_per_trigger)
    _run(queries.session_state_stream(log, store, "ledger", f"{root}/_checkpoints/ledger",
                                      idle_timeout=idle_timeout, segment_seconds=segment_seconds))
    return store.read("ledger").drop("_version")


def session_visits_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                          max_files_per_trigger: int | None = None, idle_seconds: int = 120,
                          segment_seconds: int = 3600) -> DataFrame:
    """Every session's visits, separated by more than ``idle_seconds`` without an action, as actions stream in."""
    root, store = _setup(spark, "session_visits_stream", store_dir)
    log = read_stream(spark, data_dir, "play_log", max_files_per_trigger)
    _run(queries.session_visits_stream(log, store, "visits", f"{root}/_checkpoints/visits", idle_seconds=idle_seconds,
                                       segment_seconds=segment_seconds))
    return queries.session_visits(store, "visits")


def progress_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                    max_files_per_trigger: int | None = None, competition: str = COMPETITION) -> DataFrame:
    """Levels passed and status of every attempt, kept current as submissions stream in."""
    root, store = _setup(spark, "progress_stream", store_dir)
    key = _stored_key(spark, data_dir, store, competition)
    graded = grading.grade_rows(read_stream(spark, data_dir, "answer_submissions", max_files_per_trigger), key)
    _run(queries.progress_stream(graded, store, "progress", f"{root}/_checkpoints/progress"))
    return store.read("progress").drop("_version")


def feed_upsert_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge feed deliveries into the current appearances table as they arrive."""
    root, store = _setup(spark, "feed_upsert_stream", store_dir)
    feed = read_stream(spark, data_dir, "match_appearances", max_files_per_trigger)
    _run(queries.feed_upsert_stream(feed, store, "current", f"{root}/_checkpoints/current"))
    return store.read("current").select(*tables.feed(spark, data_dir).columns)


def latest_date_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest game date and rows received per competition, kept current."""
    root, store = _setup(spark, "latest_date_stream", store_dir)
    feed = read_stream(spark, data_dir, "match_appearances", max_files_per_trigger)
    _run(queries.latest_date_stream(feed, store, "latest_dates", f"{root}/_checkpoints/latest_dates"))
    return store.read("latest_dates")


def season_counts_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Season counts per player and competition, maintained from the streaming feed."""
    root, store = _setup(spark, "season_counts_stream", store_dir)
    feed = read_stream(spark, data_dir, "match_appearances", max_files_per_trigger)
    _run(queries.season_counts_stream(feed, store, "season_counts", f"{root}/_checkpoints/season_counts"))
    return store.read("season_counts").drop("_version")


def daily_activity_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                          max_files_per_trigger: int | None = None, competition: str = COMPETITION) -> DataFrame:
    """Daily sessions, submissions and verdicts, updated as submissions stream in."""
    root, store = _setup(spark, "daily_activity_stream", store_dir)
    key = _stored_key(spark, data_dir, store, competition)
    subs = read_stream(spark, data_dir, "answer_submissions", max_files_per_trigger)
    _run(queries.daily_activity_stream(subs, key, store, "daily_activity",
                                       f"{root}/_checkpoints/daily_activity", daily_counts))
    return store.read("daily_activity").drop("_version")


def feed_validation_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate deliveries as they arrive; valid distinct rows out, the rest to quarantine."""
    root, store = _setup(spark, "feed_validation_stream", store_dir)
    feed = read_stream(spark, data_dir, "match_appearances", max_files_per_trigger)
    _run(queries.feed_validation_stream(feed, store, "valid", "quarantine", f"{root}/_checkpoints/validation"))
    return store.read_batches("valid").select(*tables.feed(spark, data_dir).columns)


def quarantined_deliveries(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows the validation stream set aside, with the first missing field."""
    return TableStore(spark, store_dir).read_batches("quarantine")
