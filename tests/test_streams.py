"""Streaming jobs equal their batch jobs across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roster_analytics.plans import appearance_feed, quiz_play, quiz_streams
from roster_analytics.sources.store import TableStore
from roster_analytics.streaming import queries
from roster_analytics.streaming.sources import read_stream

from .conftest import duck_rows, spark_rows

ARRIVAL = {"answer_submissions": "received_at", "play_log": "received_at", "match_appearances": "loaded_at"}


def _staged_source(src_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """A data folder whose ``name`` table is split into ``parts`` files in arrival order.

    Returns the folder (holding the first half of the files) and the files
    still to deliver; other tables are copied unchanged.
    """
    target = tempfile.mkdtemp(prefix=f"stream-src-{name}-")
    for other in ("quiz_appearances", "quiz_sessions"):
        shutil.copy(f"{src_dir}/{other}.parquet", f"{target}/{other}.parquet")
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by(ARRIVAL[name])
    staging = tempfile.mkdtemp(prefix="stream-parts-")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{staging}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    os.makedirs(f"{target}/{name}.parquet")
    first, rest = files[: parts // 2], files[parts // 2:]
    for i, f in enumerate(first):
        _deliver(target, name, f, i)
    return target, rest


def _deliver(target: str, name: str, path: str, order: int) -> None:
    dest = f"{target}/{name}.parquet/{os.path.basename(path)}"
    shutil.copy(path, dest)
    os.utime(dest, (1_700_000_000 + order, 1_700_000_000 + order))


def _run_in_two_parts(spark, src_dir, name, job, parts=4):
    data_dir, rest = _staged_source(src_dir, name, parts)
    store_dir = tempfile.mkdtemp(prefix="stream-store-")
    job(spark, data_dir, store_dir=store_dir, max_files_per_trigger=1)
    for i, f in enumerate(rest):
        _deliver(data_dir, name, f, 100 + i)
    return job(spark, data_dir, store_dir=store_dir, max_files_per_trigger=1)


CASES = [
    ("answer_submissions", quiz_streams.grade_stream, quiz_play.grade_submissions),
    ("answer_submissions", quiz_streams.progress_stream, quiz_play.attempt_progress),
    ("answer_submissions", quiz_streams.daily_activity_stream, quiz_play.daily_activity),
    ("play_log", quiz_streams.session_state_stream, quiz_play.hint_ledger),
    ("match_appearances", quiz_streams.feed_upsert_stream, appearance_feed.current_appearances),
    ("match_appearances", quiz_streams.season_counts_stream, appearance_feed.season_counts),
    ("match_appearances", quiz_streams.feed_validation_stream, appearance_feed.load_appearance_feed),
]


@pytest.mark.parametrize("name,stream_job,batch_job", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_equals_batch(spark, odd_dir, name, stream_job, batch_job):
    streamed = _run_in_two_parts(spark, odd_dir, name, stream_job)
    expected = batch_job(spark, odd_dir)
    assert spark_rows(streamed.select(*expected.columns)) == spark_rows(expected)


def test_visits_stream_equals_sql(spark, odd_dir):
    streamed = _run_in_two_parts(spark, odd_dir, "play_log", quiz_streams.session_visits_stream)
    assert spark_rows(streamed) == duck_rows(quiz_streams.SESSION_VISITS_STREAM_SQL, odd_dir)


def test_a_late_event_joins_two_visits(spark):
    folder = tempfile.mkdtemp(prefix="visits-")
    start = dt.datetime(2026, 1, 1)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)

    def run() -> TableStore:
        store = TableStore(spark, f"{folder}/store")
        queries.session_visits_stream(read_stream(spark, folder, "play_log", 1), store, "visits", f"{folder}/checkpoint").awaitTermination()
        return store
    # The second visit goes on from one hour to the next; a gap of exactly two minutes does not end it.
    _play(folder, 0, [(1, 7, 0, "set_difficulty", "Hard", None), (2, 7, 55, "hint", None, 1), (4, 7, 59, "correct", None, None),
                      (5, 7, 61, "hint", None, 1), (6, 7, 90, "wrong", None, None)])
    store = run()
    assert spark_rows(queries.session_visits(store, "visits")) == [
        (7, 1, at(0), at(0), 1, 0, 0, 0), (7, 2, at(55), at(55), 1, 0, 0, 1), (7, 3, at(59), at(61), 2, 1, 0, 0), (7, 4, at(90), at(90), 1, 0, 1, 0)]
    # A visit is closed once its user has been idle for long enough.
    assert queries.session_visits(store, "visits", idle_since=at(90)).count() == 3
    _play(folder, 1, [(3, 7, 57, "correct", None, None), (6, 7, 90, "wrong", None, None)])
    assert spark_rows(queries.session_visits(run(), "visits")) == [
        (7, 1, at(0), at(0), 1, 0, 0, 0), (7, 2, at(55), at(61), 4, 2, 0, 1), (7, 3, at(90), at(90), 1, 0, 1, 0)]


def test_latest_date_stream(spark, odd_dir):
    streamed = _run_in_two_parts(spark, odd_dir, "match_appearances", quiz_streams.latest_date_stream)
    raw = spark.read.parquet(f"{odd_dir}/match_appearances.parquet")
    expected = (raw.where("competition_name IS NOT NULL").groupBy("competition_name")
                .agg({"game_date": "max", "*": "count"})
                .withColumnRenamed("max(game_date)", "latest_game_date").withColumnRenamed("count(1)", "n_rows"))
    assert spark_rows(streamed.select("competition_name", "latest_game_date", "n_rows")) == \
        spark_rows(expected.select("competition_name", "latest_game_date", "n_rows"))


def test_single_file_table_streams_whole(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="single-file-")
    stream = read_stream(spark, small_dir, "play_log")
    query = (stream.writeStream.format("parquet").option("path", f"{folder}/out")
             .option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{folder}/out").count() == spark.read.parquet(f"{small_dir}/play_log.parquet").count()


def _play(folder: str, order: int, events: list[tuple]) -> None:
    """Add a file of made-up actions (event_id, session_id, minute, kind, difficulty, n_missing) to a streamed log."""
    start = dt.datetime(2026, 1, 1)
    rows = [{"event_id": e, "session_id": s, "ts": start + dt.timedelta(minutes=m), "kind": k, "difficulty": d, "n_missing": n,
             "received_at": start} for e, s, m, k, d, n in events]
    types = {"event_id": pa.int64(), "session_id": pa.int64(), "ts": pa.timestamp("us"), "kind": pa.string(),
             "difficulty": pa.string(), "n_missing": pa.int32(), "received_at": pa.timestamp("us")}
    path = f"{tempfile.mkdtemp(prefix='play-')}/part-{order}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), path)
    os.makedirs(f"{folder}/play_log.parquet", exist_ok=True)
    _deliver(folder, "play_log", path, order)


def _ledger(spark, folder: str, **options) -> dict:
    """Run the session stream to the end; event id to (attempt, difficulty, granted, hints left, batch that sent it last)."""
    store = TableStore(spark, f"{folder}/store")
    queries.session_state_stream(read_stream(spark, folder, "play_log", 1), store, "ledger", f"{folder}/checkpoint",
                                 **options).awaitTermination()
    return {r.event_id: (r.attempt, r.difficulty, r.granted, r.hints_left, r._version) for r in store.read("ledger").collect()}


def test_a_late_event_sends_only_values_that_change(spark):
    folder = tempfile.mkdtemp(prefix="late-event-")
    _play(folder, 0, [(1, 7, 0, "set_difficulty", "Hard", None), (3, 7, 10, "correct", None, None), (4, 7, 70, "hint", None, 2),
                      (5, 7, 80, "wrong", None, None), (6, 7, 130, "hint", None, 1), (7, 7, 250, "correct", None, None)])
    first = _ledger(spark, folder)
    assert first == {1: (1, "Hard", False, 1, 0), 3: (1, "Hard", False, 1, 0), 4: (1, "Hard", True, 0, 0), 5: (1, "Hard", False, 0, 0),
                     6: (2, "Hard", True, 0, 0), 7: (2, "Hard", False, 0, 0)}
    # A hint in the first hour uses up the attempt's only one; the next attempt stays as it was.
    _play(folder, 1, [(2, 7, 5, "hint", None, 1), (3, 7, 10, "correct", None, None)])
    assert _ledger(spark, folder) == first | {2: (1, "Hard", True, 0, 1), 3: (1, "Hard", False, 0, 1), 4: (1, "Hard", False, 0, 1)}


def test_idle_sessions_end_and_the_stream_still_stops(spark):
    folder = tempfile.mkdtemp(prefix="idle-session-")
    _play(folder, 0, [(1, 7, 0, "set_difficulty", "Easy", None), (2, 7, 1, "wrong", None, None), (3, 8, 0, "set_difficulty", "Easy", None),
                      (4, 8, 1, "wrong", None, None)])
    _play(folder, 1, [(5, 8, 50, "correct", None, None)])
    _play(folder, 2, [(6, 8, 100, "correct", None, None)])
    _ledger(spark, folder, idle_timeout="1 hour")
    # Session 7 was idle for more than an hour and starts anew; session 8 goes on in its second attempt.
    _play(folder, 3, [(7, 7, 101, "hint", None, 1), (8, 8, 101, "hint", None, 1)])
    after = _ledger(spark, folder, idle_timeout="1 hour")
    assert after[7][:4] == (1, None, False, 0) and after[8][:4] == (2, "Easy", True, 2)
