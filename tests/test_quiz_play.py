"""Grading, hints, attempts and progress: SQL comparisons and golden cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster_analytics.functions.columns import hint_allowance
from roster_analytics.operators import grading, progress
from roster_analytics.plans import quiz_play as jobs
from roster_analytics.sources.schemas import SCHEMAS

from .conftest import assert_matches_sql, spark_rows

SQL_CASES = [
    (jobs.grade_submissions, jobs.GRADE_SUBMISSIONS_SQL),
    (jobs.attempt_progress, jobs.ATTEMPT_PROGRESS_SQL),
    (jobs.session_attempts, jobs.SESSION_ATTEMPTS_SQL),
    (jobs.hint_ledger, jobs.HINT_LEDGER_SQL),
    (jobs.hint_usage_by_difficulty, jobs.HINT_USAGE_BY_DIFFICULTY_SQL),
    (jobs.session_summary, jobs.SESSION_SUMMARY_SQL),
    (jobs.attempt_summary, jobs.ATTEMPT_SUMMARY_SQL),
    (jobs.level_pass_rates, jobs.LEVEL_PASS_RATES_SQL),
    (jobs.player_question_stats, jobs.PLAYER_QUESTION_STATS_SQL),
    (jobs.daily_activity, jobs.DAILY_ACTIVITY_SQL),
    (jobs.common_wrong_clubs, jobs.COMMON_WRONG_CLUBS_SQL),
    (jobs.attempt_outcomes, jobs.ATTEMPT_OUTCOMES_SQL),
    (jobs.hint_effectiveness, jobs.HINT_EFFECTIVENESS_SQL),
    (jobs.submission_eligibility_audit, jobs.SUBMISSION_ELIGIBILITY_AUDIT_SQL),
    (jobs.remaining_candidates, jobs.REMAINING_CANDIDATES_SQL),
    (jobs.regrade_merged_clubs, jobs.REGRADE_MERGED_CLUBS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def ada_key(spark):
    # A one-player answer key made up for the test.
    return spark.createDataFrame([("Ada", ["Atlas", "Lyra"], 2, 17)],
                                 "player_name string, teams array<string>, n_teams int, number_of_seasons int")


GRADING_CASES = [
    ([], "pending", [], [], ["Atlas", "Lyra"]),
    (["Lyra"], "pending", ["Lyra"], [], ["Atlas"]),
    (["Lyra", "Atlas"], "correct", ["Atlas", "Lyra"], [], []),
    (["Atlas", "Vega"], "wrong", ["Atlas"], ["Vega"], ["Lyra"]),
    (["Zeta", "Vega"], "wrong", [], ["Vega", "Zeta"], ["Atlas", "Lyra"]),
    (["Atlas", "Lyra", "Vega"], "pending", ["Atlas", "Lyra"], ["Vega"], []),
    (["Atlas", "Atlas"], "pending", ["Atlas"], [], ["Lyra"]),
    (["Atlas", None, "Lyra"], "correct", ["Atlas", "Lyra"], [], []),
    (None, "pending", [], [], ["Atlas", "Lyra"]),
]


def _submissions(spark, rows):
    ts = dt.datetime(2026, 1, 1)
    data = [(i, 1, 1, 1, name, sel, ts, ts) for i, (name, sel) in enumerate(rows)]
    return spark.createDataFrame(data, "submission_id long, session_id long, attempt int, level int, "
                                       "player_name string, selection array<string>, ts timestamp_ntz, "
                                       "received_at timestamp_ntz")


def test_grading_golden(spark, ada_key):
    subs = _submissions(spark, [("Ada", c[0]) for c in GRADING_CASES] + [("Di", ["Atlas", "Lyra"])])
    got = {r.submission_id: r for r in grading.grade(subs, ada_key).collect()}
    for i, (_, verdict, matched, wrong, missing) in enumerate(GRADING_CASES):
        r = got[i]
        assert (r.verdict, r.matched, r.wrong_teams, r.missing, r.score) == (verdict, matched, wrong, missing,
                                                                             len(matched))
    unknown = got[len(GRADING_CASES)]
    assert unknown.verdict == "unknown_player" and unknown.matched is None and unknown.score is None


def test_grading_ignores_repeats_and_partitions(spark, small_dir):
    graded = jobs.grade_submissions(spark, small_dir)
    assert graded.count() == graded.select("submission_id").distinct().count()


def test_hints_golden(spark, ada_key):
    reqs = spark.createDataFrame(
        [(1, 1, 1, 1, "Ada", ["Atlas"], 2, dt.datetime(2026, 1, 1)),
         (2, 1, 1, 1, "Ada", ["Atlas"], 0, dt.datetime(2026, 1, 1)),
         (3, 1, 1, 1, "Ada", ["Atlas", "Lyra"], 2, dt.datetime(2026, 1, 1)),
         (4, 1, 1, 1, "Ada", ["Vega"], 1, dt.datetime(2026, 1, 1)),
         (5, 1, 1, 1, "Ada", ["Atlas"], None, dt.datetime(2026, 1, 1)),
         (6, 1, 1, 1, "Di", [], 3, dt.datetime(2026, 1, 1))],
        "request_id long, session_id long, attempt int, level int, player_name string, "
        "selection array<string>, hints_left int, ts timestamp_ntz")
    got = {r.request_id: r for r in grading.apply_hints(reqs, ada_key, seed=7).collect()}
    assert (got[1].granted, got[1].new_selection, got[1].hints_after, got[1].verdict) == \
        (True, ["Atlas", "Lyra"], 1, "correct")
    assert (got[2].granted, got[2].new_selection, got[2].hints_after) == (False, ["Atlas"], 0)
    assert (got[3].granted, got[3].new_selection, got[3].hints_after) == (False, ["Atlas", "Lyra"], 2)
    assert got[4].granted and got[4].revealed_team in ("Atlas", "Lyra") and got[4].hints_after == 0
    assert got[4].verdict == "wrong"
    assert (got[5].granted, got[5].hints_after) == (False, 0)
    assert (got[6].granted, got[6].verdict) == (False, "unknown_player")


def test_hint_reveal_is_uniform_and_reproducible(spark):
    key = spark.createDataFrame([("P", ["A", "B", "C", "D"], 4, 5)],
                                "player_name string, teams array<string>, n_teams int, number_of_seasons int")
    reqs = (spark.range(4000)
            .select(F.col("id").alias("request_id"), F.lit(1).cast("long").alias("session_id"),
                    F.lit(1).alias("attempt"), F.lit(1).alias("level"), F.lit("P").alias("player_name"),
                    F.array().cast("array<string>").alias("selection"), F.lit(1).alias("hints_left"),
                    F.lit(None).cast("timestamp_ntz").alias("ts")))
    first = grading.apply_hints(reqs, key, seed=3)
    counts = {r.revealed_team: r["count"] for r in first.groupBy("revealed_team").count().collect()}
    assert set(counts) == {"A", "B", "C", "D"}
    assert all(850 < c < 1150 for c in counts.values())
    again = grading.apply_hints(reqs.repartition(7), key, seed=3)
    assert sorted(first.select("request_id", "revealed_team").collect()) == \
        sorted(again.select("request_id", "revealed_team").collect())


# One session of the action log, made up for the test, in time order, with the
# expected attempt, grant and hints left of every event.
LOG = [
    (1, "set_difficulty", "Hard", None, 1, False, 1),
    (2, "hint", None, 1, 1, True, 0),
    (3, "correct", None, None, 1, False, 0),
    (4, "hint", None, 2, 1, False, 0),
    (5, "wrong", None, None, 1, False, 0),
    (6, "correct", None, None, 2, False, 1),
    (7, "hint", None, 0, 2, False, 1),
    (8, "set_difficulty", "Hard", None, 2, False, 1),
    (9, "set_difficulty", "Easy", None, 3, False, 3),
    (10, "hint", None, 2, 3, True, 2),
    (11, "replay", None, None, 3, False, 2),
    (12, "set_difficulty", "Normal", None, 4, False, 2),
]


def test_event_log_golden(spark):
    base = dt.datetime(2026, 3, 1, 12)
    rows = [(e, 9, base + dt.timedelta(minutes=e), k, d, n, base + dt.timedelta(days=13 - e))
            for e, k, d, n, *_ in LOG]
    rows.append(rows[3])  # a repeated delivery
    log = spark.createDataFrame(rows, "event_id long, session_id long, ts timestamp_ntz, kind string, "
                                      "difficulty string, n_missing int, received_at timestamp_ntz")
    got = {r.event_id: (r.attempt, r.granted, r.hints_left)
           for r in progress.hint_ledger(progress.assign_attempts(log)).collect()}
    assert got == {e: (a, g, h) for e, _, _, _, a, g, h in LOG}


def attempts_by_session(log: DataFrame) -> DataFrame:
    """Add ``attempt`` and the ``difficulty`` in force to every distinct event (one window per session)."""
    ev = log.distinct().withColumnRenamed("difficulty", "chosen")
    order = Window.partitionBy("session_id").orderBy("ts", "event_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    chosen = F.when(F.col("kind") == "set_difficulty", F.col("chosen"))
    prev_kind = F.lag("kind").over(order)
    in_force_before = F.last(chosen, ignorenulls=True).over(before)
    changes = ((F.col("kind") == "set_difficulty") & F.col("chosen").isNotNull()
               & in_force_before.isNotNull() & (F.col("chosen") != in_force_before))
    boundary = F.coalesce(prev_kind.isin("wrong", "replay"), F.lit(False)) | changes
    return (ev
            .withColumn("difficulty", F.last(chosen, ignorenulls=True).over(upto))
            .withColumn("_boundary", boundary.cast("int"))
            .withColumn("attempt", (F.lit(1) + F.sum("_boundary").over(upto)).cast("int"))
            .drop("_boundary"))


def hint_ledger_by_session(attempts: DataFrame) -> DataFrame:
    """Add ``allowance``, ``granted`` and ``hints_left`` to events with attempts (one window per attempt).

    A useful request (``hint`` with ``n_missing > 0``) is granted while fewer
    than ``allowance`` useful requests came before it in the attempt, so the
    granted count so far is ``least(useful so far, allowance)``.
    """
    order = Window.partitionBy("session_id", "attempt").orderBy("ts", "event_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    useful = ((F.col("kind") == "hint") & F.coalesce(F.col("n_missing") > 0, F.lit(False))).cast("int")
    allowance = hint_allowance(F.first("difficulty").over(upto))
    used = F.sum("_useful").over(upto)
    return (attempts
            .withColumn("_useful", useful)
            .withColumn("allowance", allowance)
            .withColumn("_used", used)
            .withColumn("granted", (F.col("_useful") == 1) & (F.col("_used") <= F.col("allowance")))
            .withColumn("hints_left", (F.col("allowance") - F.least("_used", "allowance")).cast("int"))
            .drop("_useful", "_used"))


@pytest.mark.parametrize("segment_events", [3, 7])
def test_segmented_scans_equal_session_windows(spark, odd_dir, segment_events):
    log = spark.read.parquet(f"{odd_dir}/play_log.parquet")
    cols = ["event_id", "session_id", "attempt", "difficulty", "granted", "hints_left"]
    expected = hint_ledger_by_session(attempts_by_session(log)).select(*cols)
    segmented = progress.hint_ledger(progress.assign_attempts(log, segment_events)).select(*cols)
    assert spark_rows(segmented) == spark_rows(expected)


PROGRESS_CASES = [
    ([(lvl, ["Atlas", "Lyra"]) for lvl in range(1, 11)], 10, "completed"),
    ([(1, ["Atlas", "Lyra"]), (2, ["Atlas", "Lyra"]), (3, ["Atlas", "Vega"]), (4, ["Atlas", "Lyra"])], 2, "failed"),
    ([(1, ["Atlas", "Lyra"]), (3, ["Atlas", "Lyra"])], 1, "open"),
    ([(1, ["Atlas", "Lyra"]), (2, ["Atlas", "Lyra"]), (1, ["Atlas"])], 0, "open"),
]


@pytest.mark.parametrize("levels,passed,status", PROGRESS_CASES)
def test_progress_golden(spark, ada_key, levels, passed, status):
    base = dt.datetime(2026, 5, 1)
    rows = [(i, 1, 1, lvl, "Ada", sel, base + dt.timedelta(minutes=i), base)
            for i, (lvl, sel) in enumerate(levels)]
    subs = spark.createDataFrame(rows, "submission_id long, session_id long, attempt int, level int, "
                                       "player_name string, selection array<string>, ts timestamp_ntz, "
                                       "received_at timestamp_ntz")
    got = progress.attempt_progress(grading.grade(subs, ada_key)).collect()
    assert [(r.levels_passed, r.status) for r in got] == [(passed, status)]


def test_feedback_text(spark, small_dir):
    fb = {r.submission_id: r for r in jobs.feedback_text(spark, small_dir).collect()}
    graded = {r.submission_id: r for r in jobs.grade_submissions(spark, small_dir).collect()}
    assert set(fb) == set(graded)
    for sid, g in graded.items():
        f = fb[sid]
        if g.verdict in ("pending", "unknown_player"):
            assert f.message is None
        if g.verdict == "unknown_player":
            assert f.score is None and f.out_of is None
        else:
            assert f.out_of == len(g.matched) + len(g.missing)
        if g.verdict == "wrong":
            assert f.wrong_list == ", ".join(g.wrong_teams)
            assert str(f.score) in f.message and str(f.out_of) in f.message and f.wrong_list in f.message
        else:
            assert f.wrong_list is None
        assert f.completed == (g.verdict == "correct" and g.level == 10)
        if g.verdict == "correct":
            assert "correct" in f.message and (("completed" in f.message) == f.completed)



def test_long_session_and_questions_about_somebody_else(spark, tmp_path):
    # Made-up log of one session that is many segments long.
    t0 = dt.datetime(2026, 1, 1)
    log = spark.createDataFrame(
        [(k, 1, t0 + dt.timedelta(seconds=k), "wrong" if k % 5 == 4 else "correct", None, None, t0) for k in range(1, 200)]
        + [(0, 1, t0, "set_difficulty", "Easy", None, t0)],
        "event_id long, session_id long, ts timestamp_ntz, kind string, difficulty string, n_missing int, received_at timestamp_ntz")
    rows = progress.hint_ledger(progress.assign_attempts(log, 7)).collect()
    assert {(r.event_id, r.attempt) for r in rows} == {(k, k // 5 + 1) for k in range(200)}
    assert {r.difficulty for r in rows} == {"Easy"}

    # Made-up questions and answers: right, for another player, never stored, stored without a player.
    day = dt.date(2020, 1, 1)
    spark.createDataFrame([("Ann", "A", "Champions League", day, 2), ("Ann", "B", "Champions League", day, 2),
                           ("Bob", "C", "Champions League", day, 1)],
                          SCHEMAS["quiz_appearances"]).write.parquet(f"{tmp_path}/quiz_appearances.parquet")
    spark.createDataFrame([(1, 1, 1, "Ann", t0), (1, 1, 1, "Ann", t0), (1, 1, 2, "Ann", t0), (1, 1, 4, None, t0)],
                          SCHEMAS["issued_questions"]).write.parquet(f"{tmp_path}/issued_questions.parquet")
    spark.createDataFrame([(1, 1, 1, 1, " ann ", ["B", "A"], t0, t0), (2, 1, 1, 2, "Bob", ["C", "A"], t0, t0),
                           (3, 1, 1, 3, "Bob", ["C"], t0, t0), (4, 1, 1, 4, "Bob", ["C"], t0, t0)],
                          SCHEMAS["answer_submissions"]).write.parquet(f"{tmp_path}/answer_submissions.parquet")
    graded = {r.submission_id: r for r in jobs.issued_question_grading(spark, str(tmp_path)).collect()}
    assert (graded[1].verdict, graded[1].other_player, graded[1].score) == ("correct", False, 2)
    assert (graded[2].verdict, graded[2].other_player, graded[2].wrong_teams, graded[2].missing) == ("wrong", True, ["C"], ["B"])
    assert all((graded[k].verdict, graded[k].issued_player, graded[k].other_player, graded[k].score)
               == ("not_issued", None, None, None) for k in (3, 4))
