"""Feed jobs: SQL comparisons, approximation bounds and stored outputs."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from roster_analytics.operators import feed as feed_ops
from roster_analytics.plans import appearance_feed as jobs
from roster_analytics.sources import store, tables
from roster_analytics.sources.store import TableStore

from .conftest import assert_matches_sql, duck_rows, spark_rows

SQL_CASES = [
    (jobs.current_appearances, jobs.CURRENT_APPEARANCES_SQL),
    (jobs.season_counts, jobs.SEASON_COUNTS_SQL),
    (jobs.namesake_labels, jobs.NAMESAKE_LABELS_SQL),
    (jobs.feed_quality_report, jobs.FEED_QUALITY_REPORT_SQL),
    (jobs.appearance_corrections, jobs.APPEARANCE_CORRECTIONS_SQL),
    (jobs.career_summary, jobs.CAREER_SUMMARY_SQL),
    (jobs.club_stints, jobs.CLUB_STINTS_SQL),
    (jobs.club_transfers, jobs.CLUB_TRANSFERS_SQL),
    (jobs.longest_season_streak, jobs.LONGEST_SEASON_STREAK_SQL),
    (jobs.season_rosters, jobs.SEASON_ROSTERS_SQL),
    (jobs.namesake_report, jobs.NAMESAKE_REPORT_SQL),
    (jobs.competition_overlap, jobs.COMPETITION_OVERLAP_SQL),
    (jobs.club_squad_turnover, jobs.CLUB_SQUAD_TURNOVER_SQL),
    (jobs.build_quiz_sheet, jobs.BUILD_QUIZ_SHEET_SQL),
    (jobs.answer_key_diff, jobs.ANSWER_KEY_DIFF_SQL),
    (jobs.load_appearance_feed, jobs.LOAD_APPEARANCE_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_approx_players_within_bounds(spark, mid_dir):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_players_per_season(spark, mid_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck_rows(
        "SELECT competition_name, season, count(DISTINCT player_id) FROM match_appearances "
        "WHERE NOT is_qualifier AND season IS NOT NULL GROUP BY ALL", mid_dir)}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(got[k] - exact[k]) / exact[k] <= 0.05 for k in exact if exact[k] < 100)


def _rank_ok(values, v, q, tol):
    n = len(values)
    below = sum(x < v for x in values)
    at_most = sum(x <= v for x in values)
    return below <= (q + tol) * n and at_most >= (q - tol) * n


def test_approx_season_quantiles_ranks(spark, mid_dir):
    counts = duck_rows(jobs.SEASON_COUNTS_SQL, mid_dir)
    by_comp = {}
    for _, comp, n in counts:
        by_comp.setdefault(comp, []).append(n)
    for comp, p50, p90, p99, players in jobs.approx_season_quantiles(spark, mid_dir).collect():
        values = by_comp[comp]
        assert players == len(values)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _rank_ok(values, v, q, 0.01)


def test_latency_quantiles_ranks(spark, mid_dir):
    lags = duck_rows("SELECT competition_name, epoch_us(loaded_at - CAST(game_date AS TIMESTAMP)) / 3.6e9 "
                     "FROM match_appearances WHERE game_date IS NOT NULL", mid_dir)
    by_comp = {}
    for comp, lag in lags:
        by_comp.setdefault(comp, []).append(lag)
    for comp, n, p50, p95, p99, mx in jobs.feed_latency_quantiles(spark, mid_dir).collect():
        values = by_comp[comp]
        assert n == len(values) and abs(mx - max(values)) < 1e-6
        for q, v in ((0.5, p50), (0.95, p95), (0.99, p99)):
            assert any(abs(v - x) < 1e-6 for x in values[:])
            assert _rank_ok(values, v - 1e-9, q, 0.01) or _rank_ok(values, v, q, 0.01)


def test_heavy_hitters(spark, mid_dir):
    counts = duck_rows("SELECT team_name, count(*) FROM match_appearances WHERE team_name IS NOT NULL "
                       "GROUP BY ALL", mid_dir)
    total = sum(c for _, c in counts)
    got = {r.team_name: r.approx_rows for r in jobs.heavy_hitter_clubs(spark, mid_dir).collect()}
    exact = dict(counts)
    for team, c in exact.items():
        if c >= 0.02 * total:
            assert team in got
        if c < 0.018 * total:
            assert team not in got
    for team, approx_rows in got.items():
        assert abs(approx_rows - exact[team]) <= 0.001 * total


def test_quarantine_partitions_the_input(spark, odd_dir):
    store_dir = tempfile.mkdtemp(prefix="feed-store-")
    valid = jobs.load_appearance_feed(spark, odd_dir, store_dir=store_dir)
    quarantine = TableStore(spark, store_dir).read("appearance_quarantine")
    raw = tables.feed(spark, odd_dir)
    keys = ["appearance_id", "loaded_at"]
    assert valid.count() == valid.select(*keys).distinct().count()
    assert quarantine.count() + raw.join(valid.select(*keys), keys, "left_semi").count() == raw.count()
    first = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert first <= set(feed_ops.REQUIRED_FIELDS)
    again = jobs.load_appearance_feed(spark, odd_dir, store_dir=store_dir)
    assert spark_rows(again) == spark_rows(valid)
    assert len(TableStore(spark, store_dir).versions("appearances")) == 2


def test_store_merge_keeps_newest_and_is_idempotent(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-store-"))
    t = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([(1, "a", t), (2, "b", t)], "k long, v string, at timestamp_ntz")
    newer = spark.createDataFrame([(1, "A", t + dt.timedelta(hours=1)), (3, "c", t)],
                                  "k long, v string, at timestamp_ntz")
    older = spark.createDataFrame([(1, "old", t - dt.timedelta(hours=1))], "k long, v string, at timestamp_ntz")
    store.merge("t", first, ["k"], ["at"])
    store.merge("t", newer, ["k"], ["at"])
    after = spark_rows(store.read("t"))
    store.merge("t", newer, ["k"], ["at"])
    store.merge("t", older, ["k"], ["at"])
    assert spark_rows(store.read("t")) == after
    assert [(r[0], r[1]) for r in after] == [(1, "A"), (2, "b"), (3, "c")]
    assert store.built_at("t") <= dt.datetime.now(dt.UTC).replace(tzinfo=None)


def test_current_is_batch_order_independent(spark, odd_dir):
    raw = tables.feed(spark, odd_dir)
    store = TableStore(spark, tempfile.mkdtemp(prefix="current-store-"))
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    for part in reversed(halves):
        store.merge("current", part, ["appearance_id"], ["loaded_at"])
    store.merge("current", halves[0], ["appearance_id"], ["loaded_at"])
    assert spark_rows(store.read("current").select(*raw.columns)) == \
        spark_rows(feed_ops.current_appearances(raw))


def test_labels_cover_sheet_players(spark, small_dir):
    sheet = jobs.build_quiz_sheet(spark, small_dir, store_dir=tempfile.mkdtemp(prefix="sheet-"))
    assert sheet.where(F.col("player_name").isNull()).count() == 0


def test_batch_log_writes_each_batch_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="batch-log-"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert store.write_batch("log", rows, 0)
    assert not store.write_batch("log", rows.limit(1), 0)
    assert store.write_batch("log", rows.limit(1), 1)
    assert sorted(store.read_batches("log").collect()) == [(1, "a"), (1, "a"), (2, "b")]


def test_careers_read_only_the_columns_they_need(spark, small_dir, capsys):
    jobs.career_summary(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "team_name" in plan and "raw_name" not in plan and "nationality" not in plan


def test_latest_delivery_when_one_appearance_has_most_rows(spark, monkeypatch):
    monkeypatch.setattr(store, "CROWDED", 20)
    rows = spark.range(200).selectExpr("if(id < 150, -1, id div 2) k", "if(id < 150, id div 10, id) at", "concat('row ', if(id < 150, id div 10, id)) note")
    got = {r.k: (r.at, r.note) for r in store.latest_per_key(rows, ["k"], ["at"]).collect()}
    assert got == {-1: (14, "row 14")} | {k: (2 * k + 1, f"row {2 * k + 1}") for k in range(75, 100)}


def test_repairs_send_only_rows_with_gaps(spark, small_dir, capsys):
    current = tables.feed(spark, small_dir)
    feed_ops.repair_appearances(current).explain()
    # "minutes" is never filled nor compared, so it marks whole rows: those without a gap come straight from the table.
    complete = capsys.readouterr().out.split("Union", 1)[1].split("FileScan", 1)[0]
    assert "minutes" in complete and "Exchange" not in complete and "Join" not in complete


def test_merged_tables_are_read_without_sorting_whole_files(spark, capsys):
    merged = TableStore(spark, tempfile.mkdtemp(prefix="read-store-"))
    merged.merge("t", spark.range(9).selectExpr("id k", "1 at"), ["k"], ["at"]).explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out


def test_copies_are_found_by_the_task_of_their_delivery(spark, small_dir, capsys):
    feed_ops.split_valid(tables.feed(spark, small_dir))[0].explain()
    assert re.search(r"hashpartitioning\(appearance_id#\w+, loaded_at#\w+, \d+\)", capsys.readouterr().out)
