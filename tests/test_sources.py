"""Sources: declared-schema reads, conforming projections and bound SQL."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roster_analytics.sources import external, tables
from roster_analytics.sources.schemas import QUIZ_APPEARANCES

from .conftest import spark_rows


def test_read_appearances_conforms_columns(spark, small_dir):
    df = external.read_appearances(spark, "parquet", f"{small_dir}/quiz_appearances.parquet")
    assert df.schema == QUIZ_APPEARANCES
    assert spark_rows(df) == spark_rows(tables.quiz_sheet(spark, small_dir))


def test_read_appearances_renames(spark):
    # A one-row table with other column names, made up for the test.
    folder = tempfile.mkdtemp(prefix="renamed-")
    spark.createDataFrame([("Ada", "Lyra", "CL", "2020-09-15", 17)],
                          "who string, club string, comp string, day string, n long").write.parquet(f"{folder}/t")
    df = external.read_appearances(spark, "parquet", f"{folder}/t", columns={
        "player_name": "who", "team_name": "club", "competition_name": "comp", "game_date": "day",
        "number_of_seasons": "n"})
    assert df.schema == QUIZ_APPEARANCES
    assert df.collect()[0].number_of_seasons == 17


def test_pushdown_reaches_the_scan(spark, small_dir):
    df = (tables.quiz_sheet(spark, small_dir).where(F.col("competition_name") == "Champions League")
          .select("player_name"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(competition_name), EqualTo(competition_name,Champions League)]" in plan
    assert "ReadSchema: struct<player_name:string,competition_name:string>" in plan


def test_declared_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="mismatch-")
    spark.createDataFrame([("Ada", "Lyra", "CL", "not a date", "17")],
                          "player_name string, team_name string, competition_name string, game_date string, "
                          "number_of_seasons string").write.parquet(f"{folder}/quiz_appearances.parquet")
    with pytest.raises(Exception):
        tables.quiz_sheet(spark, folder).collect()


def test_run_query_binds_values(spark, small_dir):
    tables.quiz_sheet(spark, small_dir).createOrReplaceTempView("quiz_appearances")
    sql = ("SELECT DISTINCT player_name FROM quiz_appearances "
           "WHERE competition_name = :competition AND number_of_seasons >= :n")
    got = external.run_query(spark, sql, competition="Champions League", n=17)
    from roster_analytics.plans import quiz_sheet
    want = quiz_sheet.eligible_players(spark, small_dir).select("player_name")
    assert spark_rows(got) == spark_rows(want)
    # A quote in a bound value is data, not SQL.
    assert external.run_query(spark, sql, competition="x' OR '1'='1", n=0).count() == 0
    with pytest.raises(AnalysisException):
        external.run_query(spark, sql, competition="Champions League")
