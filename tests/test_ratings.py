"""Sparse ridge regression and player ratings against a direct solution."""

from __future__ import annotations

import numpy as np
import pytest

from matchflow.operators import ridge
from matchflow.operators.ridge import solve_ridge
from matchflow.plans.ratings import player_plus_minus, starts_of
from matchflow.sources.tables import load_table


def direct(rows, penalty):
    """Exact (coefficients by key, intercept) for rows of (entries by key, target)."""
    keys = sorted({k for entries, _ in rows for k in entries})
    x = np.array([[1.0, *(entries.get(k, 0) for k in keys)] for entries, _ in rows])
    ridge = penalty * np.eye(len(keys) + 1)
    ridge[0, 0] = 0
    solution = np.linalg.solve(x.T @ x + ridge, x.T @ np.array([t for _, t in rows], float))
    return dict(zip(keys, solution[1:])), solution[0]


@pytest.mark.parametrize("penalty", [0.5, 100])
def test_equals_the_direct_solution(spark, penalty):
    rng = np.random.default_rng(4)
    rows = [({0: 2.0, **{int(k): float(rng.normal()) for k in rng.integers(0, 30, 4)}}, float(rng.normal(3, 5))) for _ in range(120)]
    entries = spark.createDataFrame([(i, k, v) for i, (es, _) in enumerate(rows) for k, v in es.items()], "row long, key int, value double")
    targets = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "row long, target double")
    found, intercept = solve_ridge(spark, entries, targets, penalty, 1e-6)
    exact, base = direct(rows, penalty)
    found = {r.key: r.coefficient for r in found.collect()}
    assert found.keys() == exact.keys() and max(abs(found[k] - exact[k]) for k in exact) < 1e-6
    assert abs(intercept - base) < 1e-4


def test_keys_of_very_different_sizes_take_few_steps(spark, monkeypatch):
    folders, stored = [], ridge._stored
    monkeypatch.setattr(ridge, "_stored", lambda df, folder: folders.append(folder) or stored(df, folder))
    rng = np.random.default_rng(5)
    rows = [({int(k): float(rng.normal() * 3 ** (k % 8)) for k in rng.integers(0, 40, 3)}, float(rng.normal())) for _ in range(300)]
    entries = spark.createDataFrame([(i, k, v) for i, (es, _) in enumerate(rows) for k, v in es.items()], "row long, key int, value double")
    targets = spark.createDataFrame([(i, t, i % 7) for i, (_, t) in enumerate(rows)], "row long, target double, part int")
    found, _ = solve_ridge(spark, entries, targets, 1.0, 1e-5)
    exact, _ = direct(rows, 1.0)
    assert max(abs(r.coefficient - exact[r.key]) for r in found.collect()) < 1e-5
    assert sum("/step-" in f for f in folders) < 40


def test_no_data(spark):
    found, intercept = solve_ridge(spark, spark.createDataFrame([], "row long, key int, value double"),
                                   spark.createDataFrame([], "row long, target double"), 1.0, 1e-6)
    assert found.collect() == [] and intercept == 0


def test_starts_need_both_teams_and_the_latest_rows(spark):
    match = "fixture_id string, snapshot string, fixture_status_short string, goals_home string, goals_away string, league_id string, league_season string, teams_home_id string, teams_away_id string, fixture_date string"
    fixtures = spark.createDataFrame([
        ("1.0", "a", "FT", "0", "5", "1", "2024", "7", "8", "TBD"), ("1", "b", "FT", "3.0", "1", "1", "2024", "7", "8", "TBD"),
        ("2", "a", "FT", "1", "1", "1", "2024", "8", "7", "TBD"), ("3", "a", "NS", None, None, "1", "2024", "8", "7", "TBD")], match)

    def eleven(*ids):
        return str([{"player": {"id": i, "name": "O'N"}} for i in ids])

    lineups = spark.createDataFrame([
        ("1", "7", "a", eleven(99), "[]"), ("1", "7.0", "b", eleven(1, 2, 2, None), "[]"), ("1", "8", "a", eleven(3), eleven(4)),
        ("2", "8", "a", eleven(3), "[]"), ("2", "7", "a", "[]", eleven(1)), ("3", "8", "a", eleven(3), "[]"), ("3", "7", "a", eleven(1), "[]")],
        "fixture string, team_id string, snapshot string, start_xi string, substitutes string")
    rows = starts_of(fixtures, lineups).select("fixture_id", "player_id", "side", "margin").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 1, 2), (1, 2, 1, 2), (1, 3, -1, 2)]


def test_ratings_of_all_players(spark, small_dir):
    starts = starts_of(load_table(spark, small_dir, "staged_fixtures"), load_table(spark, small_dir, "staged_lineups")).collect()
    matches = {}
    for s in starts:
        entries, _ = matches.setdefault(s.fixture_id, ({}, s.margin))
        entries[s.player_id] = entries.get(s.player_id, 0) + s.side
    exact, _ = direct(list(matches.values()), 100)
    rated = {r.player_id: r for r in player_plus_minus(spark, small_dir).collect()}
    assert rated.keys() == exact.keys() and max(abs(rated[p].rating - exact[p]) for p in exact) < 1e-4
    assert sum(r.matches for r in rated.values()) == len(starts)
    assert sum(r.goal_diff for r in rated.values()) == sum(s.side * s.margin for s in starts)
