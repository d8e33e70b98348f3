"""Graph jobs and models against brute-force computations on small data."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from roster_analytics.plans import appearance_feed, networks_models as jobs

from .conftest import duck_rows


def _feed_rows(data_dir, where):
    return duck_rows(f"SELECT player_id, team_name, season FROM match_appearances WHERE {where}", data_dir)


def test_club_components_match_union_find(spark, small_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_player = defaultdict(set)
    for pid, team, _ in _feed_rows(small_dir, "NOT is_qualifier AND team_name IS NOT NULL"):
        parent.setdefault(team, team)
        by_player[pid].add(team)
    for teams in by_player.values():
        teams = sorted(teams)
        for t in teams[1:]:
            a, b = find(teams[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.team_name: (r.component, r.size) for r in jobs.club_components(spark, small_dir).collect()}
    assert got == want


def test_separation_matches_bfs(spark, small_dir):
    rows = _feed_rows(small_dir, "NOT is_qualifier AND team_name IS NOT NULL AND season IS NOT NULL")
    groups, of_player = defaultdict(set), defaultdict(set)
    for pid, team, season in rows:
        groups[(team, season)].add(pid)
        of_player[pid].add((team, season))
    source = duck_rows("SELECT min(player_id) FROM match_appearances WHERE NOT is_qualifier AND team_name IS NOT NULL AND season IS NOT NULL", small_dir)[0][0]
    dist = {source: 0} if source in of_player else {}
    queue = deque(dist)
    while queue:
        p = queue.popleft()
        for g in of_player[p]:
            for q in groups[g]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    got = {r.player_id: r.hops for r in jobs.player_separation(spark, small_dir).collect()}
    assert got == dist
    assert jobs.player_separation(spark, small_dir, source=-1).count() == 0


def test_transfer_rank_matches_power_iteration(spark, small_dir):
    nodes = sorted({r[1] for r in duck_rows(appearance_feed.CLUB_STINTS_SQL, small_dir)})
    index = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for src, dst, moves, _ in duck_rows(appearance_feed.CLUB_TRANSFERS_SQL, small_dir):
        w[index[src], index[dst]] += moves
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
    got = {row.team_name: row.walk_rank for row in jobs.club_transfer_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    for t, i in index.items():
        assert abs(got[t] - r[i]) <= 1e-3 * r[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def _newton(x, y, penalty, mean, iterations=100):
    """Exact minimiser of (mean or summed) log-loss plus sum(penalty * w^2) by Newton's method."""
    w = np.zeros(x.shape[1])
    scale = 1.0 / len(y) if mean else 1.0
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-x @ w))
        grad = scale * x.T @ (p - y) + 2 * penalty * w
        hess = scale * (x.T * (p * (1 - p))) @ x + 2 * np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def _close(a, b):
    return abs(a - b) <= max(1e-3 * abs(b), 1e-3)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_difficulty_model_matches_newton(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.answer_training_rows(spark, data_dir).select("session_id", "player_name", "y").collect()
    sessions = sorted({r.session_id for r in rows})
    players = sorted({r.player_name for r in rows})
    si = {s: i for i, s in enumerate(sessions)}
    pi = {p: len(sessions) + i for i, p in enumerate(players)}
    x = np.zeros((len(rows), len(sessions) + len(players)))
    for k, r in enumerate(rows):
        x[k, si[r.session_id]] = 1.0
        x[k, pi[r.player_name]] = -1.0
    y = np.array([r.y for r in rows], dtype=float)
    w = _newton(x, y, np.full(x.shape[1], 0.5), mean=False)
    got = {r.player_name: r for r in jobs.player_difficulty_model(spark, data_dir).collect()}
    assert set(got) == set(players)
    for p in players:
        assert _close(got[p].difficulty, w[pi[p]])
        assert got[p].responses == sum(1 for r in rows if r.player_name == p)
        assert got[p].correct == sum(r.y for r in rows if r.player_name == p)


def test_answer_model_matches_newton(spark, mid_dir):
    from roster_analytics.operators import models
    from roster_analytics.plans import quiz_play, quiz_sheet
    from pyspark.sql import functions as F
    rows = jobs.answer_training_rows(spark, mid_dir)
    diff = quiz_play.attempt_difficulty(spark.read.parquet(f"{mid_dir}/quiz_sessions.parquet")).where(
        F.col("difficulty").isNotNull())
    key = quiz_sheet.player_answer_key(spark, mid_dir)
    training = rows.join(diff, ["session_id", "attempt"]).join(
        key.select("player_name", "n_teams", "number_of_seasons"), "player_name", "left")
    data = models.answer_model_rows(training).collect()
    x = np.array([[1.0] + [r[c] for c in models.ANSWER_FEATURES] for r in data])
    y = np.array([r.y for r in data])
    w = _newton(x, y, np.array([0.0] + [0.005] * 5), mean=True)
    got = {r.feature: r.weight for r in jobs.correct_answer_model(spark, mid_dir).collect()}
    names = ["intercept"] + models.ANSWER_FEATURES
    assert list(got) == names
    for name, want in zip(names, w):
        assert _close(got[name], want)


def test_career_clusters(spark, small_dir):
    a = {r.player_id: r.cluster for r in jobs.career_clusters(spark, small_dir).collect()}
    b = {r.player_id: r.cluster for r in jobs.career_clusters(spark, small_dir).collect()}
    assert a == b
    players = duck_rows("SELECT DISTINCT player_id FROM match_appearances WHERE NOT is_qualifier", small_dir)
    assert set(a) == {p for (p,) in players}
    assert len(set(a.values())) == 5
