"""Quiz-sheet jobs against their SQL statements and hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roster_analytics.functions.columns import search_key
from roster_analytics.functions.ladder import level_ladder
from roster_analytics.operators import pools, sheet
from roster_analytics.plans import quiz_sheet as jobs

from .conftest import assert_matches_sql, spark_rows

SQL_CASES = [
    (jobs.club_canonical_names, jobs.CLUB_CANONICAL_NAMES_SQL),
    (jobs.sheet_namesake_collisions, jobs.SHEET_NAMESAKE_COLLISIONS_SQL),
    (jobs.players_of_both_clubs, jobs.PLAYERS_OF_BOTH_CLUBS_SQL),
    (jobs.easy_level_one_answers, jobs.EASY_LEVEL_ONE_ANSWERS_SQL),
    (jobs.latest_game_date, jobs.LATEST_GAME_DATE_SQL),
    (jobs.eligible_players, jobs.ELIGIBLE_PLAYERS_SQL),
    (jobs.player_answer_key, jobs.PLAYER_ANSWER_KEY_SQL),
    (jobs.team_options, jobs.TEAM_OPTIONS_SQL),
    (jobs.player_team_pairs, jobs.PLAYER_TEAM_PAIRS_SQL),
    (jobs.modal_seasons, jobs.MODAL_SEASONS_SQL),
    (jobs.level_pool_sizes, jobs.LEVEL_POOL_SIZES_SQL),
    (jobs.level_pools, jobs.LEVEL_POOLS_SQL),
    (jobs.one_club_players, jobs.ONE_CLUB_PLAYERS_SQL),
    (jobs.answer_key_by_competition, jobs.ANSWER_KEY_BY_COMPETITION_SQL),
    (jobs.club_timeline, jobs.CLUB_TIMELINE_SQL),
    (jobs.season_count_audit, jobs.SEASON_COUNT_AUDIT_SQL),
    (jobs.player_lookup, jobs.PLAYER_LOOKUP_SQL),
    (jobs.club_name_variants, jobs.CLUB_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


# Appearances made up for the test: threshold edges, duplicates, accents,
# case, nulls and a player whose modal count is lower than their maximum.
GOLDEN = [
    ("Ada", "Lyra", "CL", dt.date(2020, 9, 15), 17),
    ("Ada", "Lyra", "CL", dt.date(2020, 9, 15), 17),
    ("Ada", "Atlas", "CL", dt.date(2021, 3, 5), 17),
    ("Ada", "Vega", "EL", dt.date(2024, 5, 22), 2),
    ("Ada", None, "CL", dt.date(2002, 10, 1), 17),
    ("Bo", "Zeta", "CL", dt.date(2019, 10, 1), 16),
    ("Bo", "Étoile", "CL", dt.date(2018, 10, 2), 16),
    ("Bo", "alpha", "CL", dt.date(2017, 10, 3), 16),
    ("Cy", "Atlas", "CL", dt.date(2010, 9, 14), 9),
    ("Cy", "Atlas", "CL", dt.date(2010, 9, 28), 9),
    ("Cy", "Atlas", "CL", dt.date(2005, 9, 13), 4),
    ("Di", "Vega", "EL", dt.date(2023, 2, 16), 20),
    ("Ed", "Lyra", "CL", None, None),
    ("O'Neil", "Atlas", "CL", dt.date(2016, 11, 1), 1),
    (None, "Lyra", "CL", dt.date(2001, 10, 2), 18),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, "player_name string, team_name string, competition_name string, "
                                         "game_date date, number_of_seasons int")


def test_latest_date_and_display(golden):
    row = sheet.latest_game_date(golden, "CL").collect()
    assert row == [(dt.date(2021, 3, 5), "March 05, 2021")]
    assert sheet.latest_game_date(golden, "nope").collect() == [(None, None)]


def test_eligibility_is_per_row(golden):
    def names(n):
        return [r.player_name for r in sheet.eligible_players(golden, n, "CL").orderBy("position").collect()]
    assert names(17) == ["Ada"]
    assert names(16) == ["Ada", "Bo"]
    assert names(9) == ["Ada", "Bo", "Cy"]
    assert names(1) == ["Ada", "Bo", "Cy", "O'Neil"]


def test_team_options_code_point_order(golden):
    rows = sheet.team_domain(golden).orderBy("position").collect()
    assert [r.team_name for r in rows] == ["Atlas", "Lyra", "Vega", "Zeta", "alpha", "Étoile"]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5, 6]


def test_answer_key_modes_and_nulls(golden):
    got = {r.player_name: (r.teams, r.n_teams, r.number_of_seasons)
           for r in sheet.answer_key(golden, "CL").collect()}
    assert got == {
        "Ada": (["Atlas", "Lyra"], 2, 17),
        "Bo": (["Zeta", "alpha", "Étoile"], 3, 16),
        "Cy": (["Atlas"], 1, 4),
        "Ed": (["Lyra"], 1, None),
        "O'Neil": (["Atlas"], 1, 1),
    }


def test_pool_sizes_can_run_dry(spark, golden):
    ladder = level_ladder(spark).where(F.col("difficulty") == "Easy")
    rows = pools.pool_sizes(golden, ladder, "CL").orderBy("level").collect()
    assert [(r.pool_size, r.displayed, r.remaining) for r in rows[:3]] == [(1, 1, 1), (2, 0, 1), (2, -1, 0)]
    assert len(rows) == 10


def test_lookup_binds_quotes(golden):
    rows = sheet.for_players(golden, "O'Neil").collect()
    assert len(rows) == 1 and rows[0].team_name == "Atlas"


def test_position_is_stable_across_partitionings(spark, golden):
    a = spark_rows(sheet.team_domain(golden.repartition(5)))
    b = spark_rows(sheet.team_domain(golden.coalesce(1)))
    assert a == b


def test_search_keys(spark, small_dir):
    # Made-up names for the test: accents, case and spacing variants of one name.
    df = spark.createDataFrame([("Zdeněk  Łozović ",), ("zdenek łozovic",), ("ZDENĚK ŁOZOVIĆ",), ("O'Neil-Brand (Jr)",)],
                               "player_name string")
    keys = [r[0] for r in df.select(search_key("player_name")).collect()]
    assert keys[0] == keys[1] == keys[2] == "zdenek łozovic"
    assert keys[3] == "o'neil-brand (jr)"
    index = jobs.player_name_index(spark, small_dir)
    assert index.where(F.col("search_key").isNull()).count() == 0
