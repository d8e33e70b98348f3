"""Draws: properties of issued questions, the daily challenge and review samples."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roster_analytics.functions.ladder import level_ladder
from roster_analytics.operators import sampling, sheet
from roster_analytics.plans import quiz_draws as jobs
from roster_analytics.plans import quiz_sheet

from .conftest import spark_rows


@pytest.fixture(scope="module")
def issued(spark, odd_dir):
    return jobs.issue_questions(spark, odd_dir, seed=5, store_dir=tempfile.mkdtemp(prefix="issued-"))


def test_ten_rows_per_quiz_attempt(spark, odd_dir, issued):
    sessions = spark.read.parquet(f"{odd_dir}/quiz_sessions.parquet")
    quiz = (sessions.where(F.col("difficulty").isin("Easy", "Normal", "Hard"))
            .select("session_id", "attempt").distinct())
    assert issued.count() == 10 * quiz.count()
    per = issued.groupBy("session_id", "attempt").agg(F.count_distinct("level").alias("n"))
    assert per.where(F.col("n") != 10).count() == 0


def test_players_distinct_and_eligible(spark, odd_dir, issued):
    named = issued.where(F.col("player_name").isNotNull())
    dup = named.groupBy("session_id", "attempt", "player_name").count().where(F.col("count") > 1)
    assert dup.count() == 0
    maxima = sheet.player_maxima(spark.read.parquet(f"{odd_dir}/quiz_appearances.parquet"))
    bad = named.join(maxima, "player_name", "left").where(
        F.col("max_seasons").isNull() | (F.col("max_seasons") < F.col("min_seasons")))
    assert bad.count() == 0


def test_answers_attached(spark, odd_dir, issued):
    key = quiz_sheet.player_answer_key(spark, odd_dir)
    named = issued.where(F.col("player_name").isNotNull())
    joined = named.join(key.withColumnRenamed("teams", "k_teams"), "player_name")
    assert joined.where(F.col("teams") != F.col("k_teams")).count() == 0
    assert joined.count() == named.count()


def test_draw_is_reproducible_across_partitionings(spark, odd_dir, issued):
    again = jobs.issued_questions(spark, odd_dir, seed=5)
    cols = ["session_id", "attempt", "level", "player_name"]
    assert spark_rows(issued.select(*cols)) == spark_rows(again.select(*cols))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        third = jobs.issued_questions(spark, odd_dir, seed=5)
        assert spark_rows(third.select(*cols)) == spark_rows(issued.select(*cols))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    other = jobs.issued_questions(spark, odd_dir, seed=6)
    assert spark_rows(other.select(*cols)) != spark_rows(issued.select(*cols))


def _sheet(spark, rows):
    return spark.createDataFrame(rows, "player_name string, team_name string, competition_name string, "
                                       "game_date date, number_of_seasons int")


def test_exhausted_pool_gives_nulls_from_there_on(spark):
    # Three players made up for the test; only two are ever eligible for Easy.
    d = dt.date(2020, 9, 1)
    sheet_df = _sheet(spark, [("Ada", "Lyra", "CL", d, 17), ("Bo", "Zeta", "CL", d, 16),
                              ("Cy", "Atlas", "CL", d, 9)])
    ladder = level_ladder(spark)
    sessions = spark.createDataFrame([(1, 1, "Easy"), (2, 1, "Easy"), (2, 1, "Easy")],
                                     "session_id long, attempt int, difficulty string")
    got = sampling.draw_questions(sessions, sampling.numbered_players(sheet_df, "CL"), ladder, 11, 10).collect()
    by = {(r.session_id, r.level): r.player_name for r in got}
    assert len(got) == 20
    for s in (1, 2):
        assert by[(s, 1)] == "Ada" and by[(s, 2)] == "Bo"
        assert all(by[(s, lvl)] is None for lvl in range(3, 11))


def test_draws_are_uniform_over_the_remaining_pool(spark):
    # A made-up pool: four players at 17 seasons and four more at 16.
    d = dt.date(2020, 9, 1)
    rows = [(f"P{i}", "Club", "CL", d, 17 if i < 4 else 16) for i in range(8)]
    sheet_df = _sheet(spark, rows)
    ladder = level_ladder(spark)
    sessions = spark.range(8000).select(F.col("id").alias("session_id"), F.lit(1).alias("attempt"),
                                        F.lit("Easy").alias("difficulty"))
    got = sampling.draw_questions(sessions, sampling.numbered_players(sheet_df, "CL"), ladder, 3, 10)
    rows = got.where(F.col("level") <= 2).select("session_id", "level", "player_name").collect()
    first = Counter(r.player_name for r in rows if r.level == 1)
    assert set(first) == {"P0", "P1", "P2", "P3"}
    assert all(1800 < c < 2200 for c in first.values())
    second = Counter(r.player_name for r in rows if r.level == 2)
    # Level 2 draws from 7 remaining of 8: each of P4..P7 has chance 1/7, each of P0..P3 has 3/4 * 1/7.
    for name, count in second.items():
        expected = 8000 / 7 if name >= "P4" else 8000 * 0.75 / 7
        assert abs(count - expected) < 5 * (expected ** 0.5)


def test_uniformity_check_accepts_the_draw(spark, mid_dir):
    rows = jobs.draw_uniformity_check(spark, mid_dir).collect()
    assert rows and all(r.uniform for r in rows)


def test_daily_challenge(spark, small_dir):
    a = jobs.daily_challenge_draw(spark, small_dir, seed=1, challenge_date="2026-02-01")
    pools_df = quiz_sheet.level_pools(spark, small_dir)
    assert a.join(pools_df, ["difficulty", "level", "player_name"], "left_anti").count() == 0
    non_empty = quiz_sheet.level_pool_sizes(spark, small_dir).where(F.col("pool_size") > 0).count()
    assert a.count() == non_empty
    assert spark_rows(a) == spark_rows(jobs.daily_challenge_draw(spark, small_dir, seed=1,
                                                                 challenge_date="2026-02-01"))
    b = jobs.daily_challenge_draw(spark, small_dir, seed=1, challenge_date="2026-02-02")
    assert spark_rows(a.select("difficulty", "level", "player_name")) != \
        spark_rows(b.select("difficulty", "level", "player_name"))


def test_review_sample_sizes(spark, mid_dir):
    sample = jobs.sampled_submission_review(spark, mid_dir, seed=9)
    sizes = {r.difficulty: r["count"] for r in sample.groupBy("difficulty").count().collect()}
    subs = spark.read.parquet(f"{mid_dir}/answer_submissions.parquet").dropDuplicates(["submission_id"])
    sessions = spark.read.parquet(f"{mid_dir}/quiz_sessions.parquet").dropDuplicates(["session_id", "attempt"])
    cand = {r.difficulty: r["count"] for r in subs.join(sessions, ["session_id", "attempt"])
            .where(F.col("difficulty").isNotNull()).groupBy("difficulty").count().collect()}
    assert sizes == {d: min(100, n) for d, n in cand.items()}
    assert sample.select("submission_id").distinct().count() == sample.count()
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        again = jobs.sampled_submission_review(spark, mid_dir, seed=9)
        assert spark_rows(again) == spark_rows(sample)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_question_text(spark, small_dir):
    qs = {(r.session_id, r.attempt, r.level): r for r in jobs.issued_questions(spark, small_dir).collect()}
    sizes = {(r.difficulty, r.level): r.displayed for r in quiz_sheet.level_pool_sizes(spark, small_dir).collect()}
    texts = jobs.question_text(spark, small_dir).collect()
    assert len(texts) == sum(1 for q in qs.values() if q.player_name is not None)
    for t in texts:
        q = qs[(t.session_id, t.attempt, t.level)]
        assert str(q.level) in t.heading and str(q.min_seasons) in t.heading
        assert str(sizes[(q.difficulty, q.level)]) in t.heading
        assert q.player_name in t.prompt and "Champions League" in t.prompt
        assert str(q.n_teams) in t.prompt
        if q.number_of_seasons is not None:
            assert str(q.number_of_seasons) in t.prompt
        word = " team " if q.n_teams == 1 else " teams "
        assert word in t.prompt


def test_draw_player_uniform_per_group(spark):
    # Made-up candidates: four groups of 500 players each.
    wide = spark.range(2000).select((F.col("id") % 4).alias("grp"),
                                    F.concat(F.lit("P"), F.col("id")).alias("player_name"))
    per_group = Counter()
    halves = Counter()
    for seed in range(200):
        for r in sampling.draw_player(wide, ["grp"], seed).collect():
            per_group[r.grp] += 1
            halves[int(r.player_name[1:]) < 1000] += 1
    assert per_group == {0: 200, 1: 200, 2: 200, 3: 200}
    # Each pick is uniform within its group, so about half land in the lower half of ids.
    assert 330 < halves[True] < 470
    first = spark_rows(sampling.draw_player(wide, ["grp"], 5))
    assert spark_rows(sampling.draw_player(wide.repartition(7), ["grp"], 5)) == first


def test_exclude_used_is_per_attempt(spark):
    cand = spark.createDataFrame([(1, 1, "A"), (1, 1, "B"), (1, 2, "A"), (2, 1, "A")],
                                 "session_id long, attempt int, player_name string")
    used = spark.createDataFrame([(1, 1, "A"), (1, 1, "A")], "session_id long, attempt int, player_name string")
    assert spark_rows(sampling.exclude_used(cand, used)) == [(1, 1, "B"), (1, 2, "A"), (2, 1, "A")]


def test_sorted_names_code_point_order(spark):
    df = spark.createDataFrame([("Étoile",), ("alpha",), ("Zeta",), (None,), ("Atlas",)], "team_name string")
    got = [r.team_name for r in sheet.sorted_names(df, "team_name").collect()]
    assert got == ["Atlas", "Zeta", "alpha", "Étoile", None]
