"""Expected points against direct sums, and projections against exact chances. All matches are made up for these tests."""

from __future__ import annotations

import math

import pytest

from matchflow.functions.poisson import more_or_equal
from matchflow.plans.feeds import current_matches
from matchflow.plans.forecasts import expected_points_of, season_projection, season_projection_of


def chances(a, b, last=400):
    """Exact P(X > Y) and P(X = Y) by a direct double sum."""
    p, q = ([math.exp(k * math.log(m) - m - math.lgamma(k + 1)) if m else float(k == 0) for k in range(last)] for m in (a, b))
    return sum(p[k] * sum(q[:k]) for k in range(last)), sum(x * y for x, y in zip(p, q))


def test_poisson_chances(spark):
    means = [(0.0, 0.0), (0.0, 2.5), (1.2, 0.0), (1.3, 1.3), (0.4, 3.1), (9.0, 2.0), (150.0, 140.0)]
    rows = spark.createDataFrame(means, "a double, b double")
    for a, b, found in rows.select("a", "b", more_or_equal(rows.a, rows.b)).collect():
        assert tuple(found) == pytest.approx(chances(a, b), abs=1e-10)
    row = spark.createDataFrame([(3000.0, 3000.0)], "a double, b double")
    more, equal = row.select(more_or_equal(row.a, row.b)).first()[0]
    assert 2 * more + equal == pytest.approx(1, abs=1e-9)


def test_expected_points(spark):
    match = ("fixture_id string, snapshot string, fixture_status_short string, goals_home string, goals_away string, league_id string, "
             "league_season string, teams_home_id string, teams_away_id string, fixture_date string")
    fixtures = spark.createDataFrame([("1", "a", "FT", "2", "1", "9", "2024", "7", "8", ""), ("2", "a", "FT", "0", "0", "9", "2024", "8", "7", ""),
                                      ("3", "a", "FT", "5", "0", "9", "2024", "7", "8", ""), ("4", "a", "NS", None, None, "9", "2024", "7", "8", "")], match)

    def cell(*values):
        return str([{"type": "Shots", "value": 3}, *({"type": "Expected Goals", "value": v} for v in values)])

    statistics = spark.createDataFrame([
        ("1", "7", "a", cell("9.9")), ("1", "7.0", "b", cell(" 1.5 ", "8")), ("1", "8", "a", cell("0.5")), ("2", "8", "a", cell(2)), ("2", "7", "a", cell("0")),
        ("3", "7", "a", cell("1.0")), ("3", "8", "a", cell("-1.0")), ("4", "7", "a", cell("1")), ("4", "8", "a", cell("1"))],
        "fixture string, team_id string, snapshot string, statistics string")
    rows = {r.team_id: tuple(r) for r in expected_points_of(fixtures, statistics).collect()}
    (w1, d1), (l1, _), (w2, d2), (l2, _) = chances(1.5, 0.5), chances(0.5, 1.5), chances(0, 2), chances(2, 0)
    assert rows[7] == pytest.approx((9, 2024, 7, 2, 4, 3 * w1 + d1 + 3 * w2 + d2, 2, 1.5))
    assert rows[8] == pytest.approx((9, 2024, 8, 2, 1, 3 * l1 + d1 + 3 * l2 + d2, 1, 2.5))


STATE = "fixture_id long, league_id long, season int, timestamp long, home_id long, away_id long, goals_home int, goals_away int, played boolean"


def test_projection_of_one_open_match(spark):
    # 1 beat 2 by 2:1 and 3 has not played; 1 and 3 meet: means (2 + 1.5) / 2 and (1.5 + 1) / 2
    rows = [(1, 5, 2025, 0, 1, 2, 2, 1, True), (2, 5, 2025, 0, 1, 3, None, None, False), (3, 6, 2025, 0, 1, 2, None, None, False),
            (4, 7, 2025, 0, 1, 2, 0, 0, True)]
    matches = spark.createDataFrame(rows, STATE)
    found = {(r.league_id, r.team_id): r for r in season_projection_of(matches).collect()}
    assert {k[0] for k in found} == {5, 7}  # league 6 has not begun
    win, draw = chances(1.75, 1.25)
    assert [found[5, t].points for t in (1, 2, 3)] == [3, 0, 0] and [found[5, t].remaining for t in (1, 2, 3)] == [1, 0, 1]
    assert found[5, 1].expected_points == pytest.approx(3 + 3 * win + draw, abs=0.05)
    assert found[5, 3].expected_points == pytest.approx(3 * (1 - win - draw) + draw, abs=0.05)
    # 3 wins the title on goal difference if it wins by two or more, or by one and three or more goals; 2:1 is a tie
    p, q = ([math.exp(-m) * m**k / math.factorial(k) for k in range(40)] for m in (1.75, 1.25))
    ahead = sum(p[a] * q[b] for a in range(40) for b in range(a + 1, 40) if (b - a, b) >= (1 + a - b, 2 + a))
    assert found[5, 3].title_share == pytest.approx(ahead, abs=0.02)
    assert [found[7, t].title_share for t in (1, 2)] == [1, 1]  # level on everything
    again = season_projection_of(matches.repartition(3)).collect()
    assert sorted(again) == sorted(found.values())


def test_projection_of_the_feed(spark, small_dir):
    rows = season_projection(spark, small_dir).collect()
    assert rows
    for season in {(r.league_id, r.season) for r in rows}:
        table = [r for r in rows if (r.league_id, r.season) == season]
        assert sum(r.title_share for r in table) >= 1 - 1e-9
        assert all(r.points <= r.expected_points <= r.points + 3 * r.remaining for r in table)


def test_last_landed_state_counts(spark):
    def response(request, landed, status, goals, code=200):
        item = ((1, 100, (status,)), (5, 2025), ((7,), (8,)), goals)
        return request, landed, code, ("5",), [item]

    schema = ("request_id long, landed_at string, status int, parameters struct<league:string>, response array<struct<"
              "fixture:struct<id:bigint,timestamp:bigint,status:struct<short:string>>,league:struct<id:bigint,season:int>,"
              "teams:struct<home:struct<id:bigint>,away:struct<id:bigint>>,goals:struct<home:int,away:int>>>")
    rows = [response(1, "b", "FT", (1, 0)), response(2, "b", "FT", (2, 0)), response(3, "a", "NS", (None, None)), response(4, "c", "FT", (9, 9), 500)]
    found = current_matches(spark.createDataFrame(rows, schema)).collect()
    assert [(r.fixture_id, r.goals_home, r.played) for r in found] == [(1, 2, True)]
