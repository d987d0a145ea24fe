"""Players' absences, on made-up matches and against a plain count over the small tables."""

from __future__ import annotations

from collections import defaultdict

from matchflow.plans.absences import listed_players, player_absences, player_absences_of
from matchflow.plans.common import fixture_kickoffs, played_matches
from matchflow.sources.tables import load_table

FIXTURES = ("fixture_id string, snapshot string, fixture_date string, league_season string, fixture_status_short string, goals_home string, "
            "goals_away string, teams_home_id string, teams_away_id string")
LINEUPS = "fixture string, team_id string, snapshot string, start_xi string, substitutes string"


def listed(*ids) -> str:
    return str([{"player": {"id": i}} for i in ids])


def test_absences_of_made_up_matches(spark):
    def match(i, day, goals, season="2024", status="FT", home="1", snapshot="b"):
        return (str(i), snapshot, f"2024-08-{day:02d}T15:00:00+00:00", season, status, *goals, home, "2" if home == "1" else "1")

    fixtures = [match(1, 1, "10"), match(2, 2, "10"), match(3, 3, "22", home="2"), match(4, 4, "30", status="PST"), match(5, 5, "10"),
                match(6, 6, "01", home="2"), match(7, 7, "10", season="2025"), match(2, 2, "05", snapshot="a"), match(8, 5, "10"),
                match(9, 2, "10", season=None)]
    lineups = [("1", "1", "b", listed(7, 8), listed()), ("2.0", "1", "b", listed(8), None), ("3", "1", "b", listed(8), "unreadable"),
               ("3", "1", "a", listed(7), listed()), ("4", "1", "b", listed(8, 8, None), listed()), ("5", "1", "b", listed(8), listed("7.0")),
               ("6", "1", "b", listed(7), listed()), ("7", "1", "b", listed(8), listed()), ("8", "1", "b", listed(None), "[]"),
               ("9", "1", "b", listed(8), listed())]
    found = player_absences_of(spark.createDataFrame(fixtures, FIXTURES), spark.createDataFrame(lineups, LINEUPS)).collect()
    # player 7 misses matches 2 (won), 3 (drawn) and 4 (put off); player 8 does not come back within the season
    assert [(r.player_id, r.team_id, r.season, r.first_missed, r.absent_from.day, r.absent_to.day, r.missed, r.points) for r in found] == [
        (7, 1, 2024, 2, 2, 4, 3, 4)]


def test_absences_equal_a_plain_count(spark, small_dir):
    staged = load_table(spark, small_dir, "staged_fixtures")
    kickoffs = {r.fixture_id: r.kickoff for r in fixture_kickoffs(staged).collect() if r.kickoff}
    seasons = {int(float(r.fixture_id)): int(float(r.league_season)) for r in staged.orderBy("snapshot").collect()}
    won = defaultdict(int)
    for r in played_matches(staged).collect():
        won[r.fixture_id, r.home_id] = 3 if r.goals_home > r.goals_away else int(r.goals_home == r.goals_away)
        won[r.fixture_id, r.away_id] = 3 if r.goals_away > r.goals_home else int(r.goals_home == r.goals_away)
    teams = defaultdict(list)
    for r in listed_players(load_table(spark, small_dir, "staged_lineups")).collect():
        if r.fixture_id in kickoffs:
            teams[r.team_id, seasons[r.fixture_id]].append((kickoffs[r.fixture_id], r.fixture_id, set(r.players)))
    expected = set()
    for (team, season), rows in teams.items():
        rows.sort(key=lambda row: row[:2])
        for player in set().union(*(row[2] for row in rows)):
            there = [i for i, row in enumerate(rows) if player in row[2]]
            for i, j in zip(there, there[1:]):
                if j > i + 1:
                    gap = rows[i + 1:j]
                    expected.add((player, team, season, gap[0][1], gap[0][0], gap[-1][0], len(gap), sum(won[row[1], team] for row in gap)))
    found = [tuple(r) for r in player_absences(spark, small_dir).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected
