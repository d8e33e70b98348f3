"""Ingestion, refresh and incremental upkeep of stored tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from roster_analytics.operators import sheet
from roster_analytics.plans import appearance_feed, quiz_sheet, stored_tables as jobs
from roster_analytics.sources import tables
from roster_analytics.sources.schemas import SCHEMAS
from roster_analytics.sources.store import TableStore

from .conftest import assert_matches_sql, spark_rows

SQL_CASES = [
    (jobs.load_quiz_sheet, jobs.LOAD_QUIZ_SHEET_SQL),
    (jobs.load_submissions, jobs.LOAD_SUBMISSIONS_SQL),
    (jobs.load_play_log, jobs.LOAD_PLAY_LOG_SQL),
    (jobs.publish_answer_key, jobs.PUBLISH_ANSWER_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_reruns_add_nothing(spark, odd_dir):
    store_dir = tempfile.mkdtemp(prefix="ingest-")
    first = spark_rows(jobs.load_submissions(spark, odd_dir, store_dir=store_dir))
    assert spark_rows(jobs.load_submissions(spark, odd_dir, store_dir=store_dir)) == first
    log = spark_rows(jobs.load_play_log(spark, odd_dir, store_dir=store_dir))
    assert spark_rows(jobs.load_play_log(spark, odd_dir, store_dir=store_dir)) == log


def test_quiz_sheet_storage_is_partitioned_and_quarantined(spark, odd_dir):
    store_dir = tempfile.mkdtemp(prefix="sheet-store-")
    usable = jobs.load_quiz_sheet(spark, odd_dir, store_dir=store_dir)
    store = TableStore(spark, store_dir)
    quarantine = store.read("quiz_sheet_quarantine")
    assert usable.count() + quarantine.count() == tables.quiz_sheet(spark, odd_dir).count()
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"player_name",
                                                                                     "competition_name"}
    plan = store.read("quiz_sheet").where(F.col("competition_folder") == "Champions League")
    assert "PartitionFilters: [isnotnull(competition_folder" in plan._jdf.queryExecution().executedPlan().toString()


def test_refresh_rebuilds_only_when_stale_or_forced(spark, small_dir):
    store_dir = tempfile.mkdtemp(prefix="refresh-")
    first = {r.result_name: r for r in jobs.refresh_quiz_tables(spark, small_dir, store_dir=store_dir).collect()}
    assert set(first) == {"latest_game_date", "team_options", "player_answer_key", "level_pool_sizes"}
    assert all(r.rebuilt for r in first.values())
    assert first["latest_game_date"].row_count == 1 and first["level_pool_sizes"].row_count == 30
    assert first["player_answer_key"].row_count == quiz_sheet.player_answer_key(spark, small_dir).count()
    fresh = {r.result_name: r for r in jobs.refresh_quiz_tables(spark, small_dir, store_dir=store_dir).collect()}
    assert not any(r.rebuilt for r in fresh.values())
    assert all(fresh[n].built_at == first[n].built_at for n in fresh)
    stale = jobs.refresh_quiz_tables(spark, small_dir, max_age_s=0, store_dir=store_dir).collect()
    assert all(r.rebuilt for r in stale)
    forced = jobs.refresh_quiz_tables(spark, small_dir, force=True, store_dir=store_dir).collect()
    assert all(r.rebuilt for r in forced)
    stored = TableStore(spark, store_dir).read("player_answer_key")
    assert spark_rows(stored) == spark_rows(quiz_sheet.player_answer_key(spark, small_dir))


def test_incremental_key_after_every_batch(spark, odd_dir):
    rows = tables.quiz_sheet(spark, odd_dir)
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=4)
    store = TableStore(spark, tempfile.mkdtemp(prefix="inc-key-"))
    seen = None
    for i, part in enumerate(parts):
        seen = part if seen is None else seen.unionByName(part)
        got = jobs.update_answer_key(store, part, i)
        assert spark_rows(got.select("player_name", "teams", "n_teams", "number_of_seasons")) == \
            spark_rows(sheet.answer_key(seen))
    again = jobs.update_answer_key(store, parts[0], 0)
    assert spark_rows(again) == spark_rows(got)


def test_merges_write_only_their_rows_and_compaction_keeps_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.merge("t", spark.range(1000).selectExpr("id k", "1 at", "'old' v"), ["k"], ["at"])
    store.merge("t", spark.createDataFrame([(5, 2, "new"), (6, 0, "late"), (7, 1, "tie")], "k long, at int, v string"), ["k"], ["at"])
    last = f"{tmp_path}/t/{store.versions('t')[-1]}"
    assert spark.read.parquet(last).count() == 3
    before = spark_rows(store.read("t"))
    assert len(before) == 1000 and {r for r in before if r[2] != "old"} == {(5, 2, "new"), (7, 1, "tie")}
    store.compact("t")
    assert spark_rows(store.read("t")) == before
    store.merge("t", spark.createDataFrame([(5, 1, "late")], "k long, at int, v string"), ["k"], ["at"])
    assert spark_rows(store.read("t")) == before


def _sheet(spark, rows):
    return spark.createDataFrame([(p, t, c, dt.date(2020, 1, 1), n) for p, t, c, n in rows], SCHEMAS["quiz_appearances"])


def test_quiz_sheet_keeps_odd_competition_names(spark, tmp_path):
    rows = _sheet(spark, [("Ann", "A", "", 1), ("Ann", "A", "2020", 1), ("Ann", "A", "2020-01-01", 1)])
    rows.write.parquet(f"{tmp_path}/in/quiz_appearances.parquet")
    assert spark_rows(jobs.load_quiz_sheet(spark, f"{tmp_path}/in", f"{tmp_path}/out")) == spark_rows(rows)


def test_session_that_arrives_after_its_submission(spark, tmp_path):
    t0 = dt.datetime(2026, 1, 1)
    for folder, sessions in (("first", []), ("second", [(1, 1, "Easy", t0)])):
        spark.createDataFrame(sessions, SCHEMAS["quiz_sessions"]).write.parquet(f"{tmp_path}/{folder}/quiz_sessions.parquet")
        spark.createDataFrame([(1, 1, 1, 1, "Ann", ["A"], t0, t0)],
                              SCHEMAS["answer_submissions"]).write.parquet(f"{tmp_path}/{folder}/answer_submissions.parquet")
    valid = [[r.valid for r in jobs.load_submissions(spark, f"{tmp_path}/{folder}", f"{tmp_path}/out").collect()]
             for folder in ("first", "second")]
    assert valid == [[False], [True]]


def test_answer_key_batches_in_any_order(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    parts = {4: [("Ann", "A", "Champions League", 2)], 5: [("Ann", "B", "Champions League", 2)]}
    for number in (5, 4):
        key = jobs.update_answer_key(store, _sheet(spark, parts[number]), number)
    assert [r.teams for r in key.collect()] == [["A", "B"]]


def test_feed_without_a_declared_column_fails(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/match_appearances.parquet").drop("team_name").write.parquet(f"{tmp_path}/match_appearances.parquet")
    with pytest.raises(ValueError, match="team_name"):
        appearance_feed.load_appearance_feed(spark, str(tmp_path), f"{tmp_path}/out")


def test_current_appearances_from_two_deliveries(spark, small_dir, tmp_path):
    feed = tables.feed(spark, small_dir)
    for k, part in enumerate(("loaded_at >= timestamp_ntz '2010-01-01 00:00:00'", "loaded_at < timestamp_ntz '2010-01-01 00:00:00'")):
        feed.where(part).write.parquet(f"{tmp_path}/{k}/match_appearances.parquet")
        current = appearance_feed.current_appearances(spark, f"{tmp_path}/{k}", f"{tmp_path}/out")
    assert spark_rows(current) == spark_rows(appearance_feed.current_appearances(spark, small_dir))
