"""Published answers, merged club names and answer times, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from roster_analytics.operators import sheet
from roster_analytics.plans import appearance_feed, networks_models, quiz_play, quiz_sheet, stored_tables
from roster_analytics.sources.schemas import SCHEMAS
from roster_analytics.sources.store import TableStore

from .conftest import spark_rows

DAY, NOON = dt.date(2019, 9, 1), dt.datetime(2026, 1, 1, 12)
CL, EL = "Champions League", "Europa League"


def _write(spark, folder, **rows) -> str:
    """Store made-up tables by name; the folder is returned."""
    for name, content in rows.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _delivery(appearance, player, name, team, competition=CL, qualifier=False, season=2019, loaded=2019):
    return (appearance, 1, player, name, None, team, competition, DAY, season, qualifier, 90, dt.datetime(loaded, 12, 1))


FEED = [_delivery(1, 1, "Ann", "Lyra"), _delivery(2, 1, "Ann", "LYRA "), _delivery(3, 1, "Ann", "Zeta", qualifier=True),
        _delivery(4, 2, "Bo", "Lyra"), _delivery(4, 2, "Bo", "Atlas", loaded=2021), _delivery(5, 3, "Ann", "Atlas", loaded=2021),
        _delivery(6, 4, "Cy", "Lyra", competition=EL), _delivery(7, 5, None, "Lyra", loaded=2021), _delivery(8, 6, "Di", None)]


def test_published_answers_use_one_name_per_club(spark, tmp_path):
    data = _write(spark, tmp_path / "in", match_appearances=FEED, quiz_appearances=[])
    rows = {r.player_name: (r.teams, r.n_teams, r.number_of_seasons) for r in stored_tables.publish_answer_key(spark, data).collect()}
    assert rows == {"Ann (unknown, 2019-2019, 1)": (["Lyra"], 1, 1), "Ann (unknown, 2019-2019, 3)": (["Atlas"], 1, 1),
                    "Bo": (["Atlas"], 1, 1), "Di": ([], 0, None)}


def test_a_run_stopped_halfway_leaves_the_old_pair(spark, tmp_path, monkeypatch):
    data, out = _write(spark, tmp_path / "in", match_appearances=FEED[:1], quiz_appearances=[]), str(tmp_path / "out")
    stored_tables.publish_answer_key(spark, data, out)
    before = {name: spark_rows(df) for name, df in TableStore(spark, out).published("quiz").items()}
    assert set(before) == {"sheet", "answers"}
    data = _write(spark, tmp_path / "later", match_appearances=FEED, quiz_appearances=[])
    monkeypatch.setattr(sheet, "answer_key", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stored_tables.publish_answer_key(spark, data, out)
    assert {name: spark_rows(df) for name, df in TableStore(spark, out).published("quiz").items()} == before
    monkeypatch.undo()
    stored_tables.publish_answer_key(spark, data, out)
    now = TableStore(spark, out).published("quiz")
    assert now["answers"].count() == 4 and now["sheet"].count() == 6


def test_changes_between_two_builds(spark, tmp_path):
    data = _write(spark, tmp_path, match_appearances=FEED)
    rows = {r.player_id: (r.player_name, r.teams_added, r.teams_removed) for r in appearance_feed.answer_key_diff(spark, data).collect()}
    # Player 1 only got a longer name; player 5 has none and is in no sheet.
    assert rows == {2: ("Bo", ["Atlas"], ["Lyra"]), 3: ("Ann (unknown, 2019-2019, 3)", ["Atlas"], [])}


QUESTIONS = [(1, 1, level, "Ann" if level < 3 else None, NOON) for level in (1, 2, 3)]


def _answer(number, level, selection, seconds, session=1):
    at = NOON + dt.timedelta(seconds=seconds)
    return (number, session, 1, level, "Ann", selection, at, at)


def test_answers_failed_by_a_spelling(spark, tmp_path):
    sheet_rows = [("Ann", "Lyra", CL, DAY, 2), ("Ann", "LYRA", CL, DAY, 2), ("Ann", "Zeta", CL, DAY, 2), ("Bo", "Lyra", EL, DAY, 1)]
    submissions = [_answer(1, 1, ["Zeta", "lyra "], 5), _answer(2, 1, ["Lyra", "Zeta"], 5), _answer(3, 2, ["Lyra", "LYRA", "Zeta"], 5),
                   _answer(4, 2, ["Lyra", "Zeta", "Other"], 5), _answer(5, 2, None, 5), _answer(6, 3, ["Lyra", "Zeta"], 5)]
    data = _write(spark, tmp_path, quiz_appearances=sheet_rows, match_appearances=[_delivery(1, 9, "Ed", "lyra ")], issued_questions=QUESTIONS,
                  answer_submissions=submissions + submissions[:1])
    rows = {r.submission_id: (r.verdict, r.merged_verdict) for r in quiz_play.regrade_merged_clubs(spark, data).collect()}
    assert rows == {1: ("pending", "correct"), 2: ("pending", "correct"), 4: ("wrong", "pending")}


def test_answer_times_run_from_the_question_to_the_first_answer(spark, tmp_path):
    questions = [(s, 1, 1, "Ann", NOON) for s in (1, 2, 3, 4)] + [(5, 1, 1, None, NOON), (6, 1, 1, "Ann", NOON), (1, 1, 1, "Ann", NOON)]
    submissions = [_answer(1, 1, ["Lyra"], 9.5), _answer(2, 1, ["Zeta"], 4), _answer(3, 1, [], 1), _answer(4, 1, ["Lyra"], -1, session=2),
                   _answer(5, 1, ["Lyra", "Zeta"], 3, session=3), _answer(6, 1, ["Lyra"], 7, session=5)]
    data = _write(spark, tmp_path, quiz_appearances=[("Ann", "Lyra", CL, DAY, 2)], issued_questions=questions, answer_submissions=submissions,
                  quiz_sessions=[(s, 1, "Easy" if s < 6 else None, NOON) for s in range(1, 7)])
    assert spark_rows(quiz_play.answer_times_by_level(spark, data)) == sorted([("Easy", 1, 4, 2, 2, 1.5), (None, 1, 1, 0, 1, None)], key=repr)


def test_search_takes_every_character_for_itself(spark, tmp_path):
    names = ["Ana Márquez", "MAR", "Omar", "Ma_r", "100% Ed", None, "Mar"]
    data = _write(spark, tmp_path, quiz_appearances=[(name, "Lyra", EL, DAY, 1) for name in names + names[:1]])
    find = lambda text: [(r.player_name, r.extra_chars) for r in quiz_sheet.player_search(spark, data, text).orderBy("closeness_rank").collect()]
    assert find(" MÁR") == find("mar  ") == [("MAR", 0), ("Mar", 0), ("Omar", 1), ("Ana Márquez", 8)]
    assert find("_") == [("Ma_r", 3)] and find("%") == [("100% Ed", 6)]
    assert find("a  m") == [("Ana Márquez", 8)] and find(" ") == find("") == find(None) == find("x.") == []


def test_merging_into_a_table_that_was_written_whole(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(10).selectExpr("id k", "1 at", "'old' v"))
    store.merge("t", spark.createDataFrame([(5, 2, "new"), (6, 0, "late"), (10, 1, "more")], "k long, at int, v string"), ["k"], ["at"])
    rows = spark_rows(store.read("t"))
    assert len(rows) == 11 and {r for r in rows if r[2] != "old"} == {(5, 2, "new"), (10, 1, "more")}
    store.compact("t")
    assert spark_rows(store.read("t")) == rows
    store.write("t", spark.range(3).selectExpr("id k", "1 at", "'newest' v"))
    assert store.read("t").count() == 3


def test_separation_starts_at_a_player_with_a_club(spark, tmp_path):
    feed = [_delivery(1, 1, "Ann", None), _delivery(2, 2, "Bo", "Lyra"), _delivery(3, 3, "Cy", "Lyra"), _delivery(4, 4, "Di", "Zeta")]
    assert spark_rows(networks_models.player_separation(spark, _write(spark, tmp_path, match_appearances=feed))) == [(2, 0), (3, 1)]
