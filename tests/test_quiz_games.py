"""Leaderboard, unfinished games, forecasts, held-back questions and repaired appearances: SQL on stored tables, made-up cases."""

from __future__ import annotations

import datetime as dt

import pytest

from roster_analytics.plans import appearance_feed, quiz_games, quiz_sheet, stored_tables
from roster_analytics.sources.store import TableStore

from .conftest import assert_matches_sql, spark_rows
from .test_answer_changes import CL, DAY, EL, NOON, _write

JOBS = [(quiz_games.leaderboard, quiz_games.LEADERBOARD_SQL), (quiz_games.resume_sessions, quiz_games.RESUME_SESSIONS_SQL),
        (quiz_games.difficulty_forecast, quiz_games.DIFFICULTY_FORECAST_SQL),
        (stored_tables.hold_back_questions, stored_tables.HOLD_BACK_QUESTIONS_SQL),
        (appearance_feed.repair_appearances, appearance_feed.REPAIR_APPEARANCES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_equals_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


SHEET = [("Ann", "Lyra", CL, DAY, 12)]


def _answer(number, session, attempt, level, selection, seconds):
    at = NOON + dt.timedelta(seconds=seconds)
    return (number, session, attempt, level, "Ann", selection, at, at)


def test_equal_results_share_a_place(spark, tmp_path):
    sessions = [(s, 1, "Easy", NOON) for s in (1, 2, 3, 4)] + [(4, 2, "Easy", NOON), (5, 1, "Hard", NOON), (6, 1, None, NOON)]
    answers = [_answer(1, 1, 1, 1, ["Lyra"], 9), _answer(2, 2, 1, 1, ["Lyra"], 9), _answer(3, 3, 1, 1, ["Lyra"], 9.5),
               # Session 4's second attempt is slower but went further; level 4 does not count without level 3.
               _answer(4, 4, 1, 1, ["Lyra"], 1), _answer(5, 4, 2, 1, ["Lyra"], 50), _answer(6, 4, 2, 2, ["Lyra"], 40),
               _answer(7, 4, 2, 4, ["Lyra"], 99), _answer(8, 5, 1, 1, ["Lyra"], -2), _answer(9, 6, 1, 1, ["Lyra"], 5)]
    data = _write(spark, tmp_path, quiz_appearances=SHEET, quiz_sessions=sessions + sessions[:1], answer_submissions=answers + answers[:1])
    assert spark_rows(quiz_games.leaderboard(spark, data)) == [
        ("Easy", 1, 1, 1, 9.0, 2), ("Easy", 2, 1, 1, 9.0, 2), ("Easy", 3, 1, 1, 9.5, 4), ("Easy", 4, 2, 2, 50.0, 1), ("Hard", 5, 1, 1, -2.0, 1)]


def test_forecast_needs_an_answered_player_at_every_level(spark, tmp_path):
    data = _write(spark, tmp_path, quiz_appearances=SHEET + [("Bo", "Lyra", CL, DAY, 3)],
                  answer_submissions=[_answer(1, 1, 1, 1, ["Lyra"], 1), _answer(2, 2, 1, 1, ["Zeta"], 1), _answer(3, 3, 1, 1, [], 1)])
    assert spark_rows(quiz_games.difficulty_forecast(spark, data, highest=13)) == [
        (10, 1, round(0.5 ** 10, 9)), (11, 1, round(0.5 ** 10, 9)), (12, 1, round(0.5 ** 10, 9)), (13, 0, None)]


def test_sheet_without_held_back_players(spark, tmp_path):
    rows = [("Ann", "Lyra", CL, DAY, 17), ("Ann", "LYRA ", CL, DAY, 17), ("Ann", "Lyra", EL, DAY, 2), ("Bo", None, CL, DAY, 8),
            ("Cy", "Zeta", CL, DAY, 8), ("Di", "Zeta", CL, DAY, 9), (None, "Zeta", CL, DAY, 9)]
    players = [(1, "Cy", None, "Cy"), (2, "Cy", None, "Cy"), (3, "Di", None, "Di")]
    data, out = _write(spark, tmp_path / "in", quiz_appearances=rows, quiz_players=players), str(tmp_path / "out")
    assert spark_rows(stored_tables.hold_back_questions(spark, data, out)) == [
        ("Ann", ("split_club",)), ("Bo", ("no_club", "no_season_count")), ("Cy", ("mixed_namesakes",))]
    published = TableStore(spark, out).published("quiz")
    assert spark_rows(published["sheet"].select("player_name", "competition_name")) == [("Ann", EL), ("Di", CL), (None, CL)]
    # Di, with nine seasons, is the only player left: enough for one level of a game, and gone at the next.
    empty = {(r.difficulty, r.level) for r in published["empty_levels"].collect()}
    assert len(empty) == 30 and quiz_sheet.level_pool_sizes(spark, data).where("remaining = 0").count() < 30


def test_gaps_are_filled_only_where_related_rows_agree(spark, tmp_path):
    def row(appearance, game, player, name, team, date, season, loaded=1):
        return (appearance, game, player, name, None, team, CL, date, season, False, None, dt.datetime(2024, 1, loaded))
    may = dt.date(2020, 5, 1)
    feed = [row(1, 1, 1, "Ann", "Lyra", may, None), row(2, 1, 1, None, None, None, None), row(3, 2, 2, "Bo", "Lyra", may, 2019),
            row(4, 3, 2, "Bob", "Zeta", None, 2019), row(5, 3, 2, None, None, None, None),
            # The earlier delivery knew the date, but it was superseded.
            row(6, 4, 3, "Cy", "Lyra", may, 2019), row(6, 4, 3, "Cy", "Lyra", None, None, loaded=2)]
    out = appearance_feed.repair_appearances(spark, _write(spark, tmp_path, match_appearances=feed))
    assert spark_rows(out.select("appearance_id", "raw_name", "team_name", "game_date", "season", "filled")) == [
        (1, "Ann", "Lyra", may, 2019, ("season",)), (2, "Ann", "Lyra", may, 2019, ("game_date", "raw_name", "season", "team_name")),
        (3, "Bo", "Lyra", may, 2019, ()), (4, "Bob", "Zeta", None, 2019, ()), (5, None, None, None, 2019, ("season",)),
        (6, "Cy", "Lyra", None, None, ())]
