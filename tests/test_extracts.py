"""Weekly extracts from JSON responses. All responses are made up for these tests."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from matchflow.plans.extracts import run_extracts


def match(i, home=1, away=2, **more):
    return {"fixture": {"id": i, "date": "2025-08-16T15:00:00+02:00", "venue": {"id": 5, "name": 'The "Old", Park', "city": None}},
            "teams": {"home": {"id": home, "name": "A\nB"}, "away": {"id": away, "name": "C"}}, "goals": {"home": 1, "away": None}} | more


def statistics(team, *values):
    return {"team": {"id": team, "name": "A"}, "statistics": [{"type": t, "value": v} for t, v in values]}


def lineup(team, starters, bench):
    return {"team": {"id": team, "name": "A"}, "formation": "4-4-2", "coach": {"id": 3}, "startXI": [{"player": {"id": i, "name": "O'N  é"}} for i in starters],
            "substitutes": [{"player": {"id": i}} for i in bench]}


def response(snapshot, parameters, items, status=200):
    return {"request_id": 1, "snapshot": snapshot, "landed_at": f"{snapshot}T10:00:00Z", "status": status, "parameters": parameters, "response": items}


def write(folder, kind, *lines):
    os.makedirs(f"{folder}/{kind}", exist_ok=True)
    with open(f"{folder}/{kind}/part-{uuid.uuid4().hex}.json", "w") as f:
        f.writelines((line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines)


W1, W2, W3 = "2025-08-18", "2025-08-25", "2025-09-01"
LEAGUE = {"league": "7", "season": "2025"}


@pytest.fixture()
def landed(scratch):
    folder = f"{scratch}/responses"
    write(folder, "fixture", response(W1, LEAGUE, [match(10), match(11)]), response(W1, LEAGUE, [match(12)], status=429), response(W1, None, [match(13)]),
          response(W2, LEAGUE, [match(10)], status=None), response(W2, LEAGUE, [match(10)]), response(W3, LEAGUE, []), "{broken")
    nine = [("a", None), (None, "3"), *((f"t{i}", str(i)) for i in range(7))]
    write(folder, "statistic", response(W1, {"fixture": "10"}, [statistics(1, *nine), statistics(2)]), response(W1, {"fixture": "99"}, [statistics(1, ("a", "1"))]),
          response(W2, {"fixture": "11"}, [statistics(1, ("a", "1"))]), response(W2, {"fixture": "10"}, [statistics(1, ("a", "55%"))]))
    write(folder, "lineup", response(W1, {"fixture": "11"}, [lineup(1, range(11), [20])]), response(W2, {"fixture": "10"}, [lineup(1, [1, 2, 2], [3]), lineup(2, [], [])]),
          response(W3, {"fixture": "10"}, [lineup(1, [1], [])]))
    return folder


def test_tables_hold_every_week_and_lineups_the_last(spark, scratch, landed):
    database = f"extracts_{uuid.uuid4().hex[:8]}"

    def run():
        return sorted(map(tuple, run_extracts(spark, landed, f"{scratch}/staged", f"{scratch}/warehouse", database).collect()))

    # statistics: 8 of 9 entries, one of them without a type, and one entry a week later; only the listed matches count
    expected = [("10", 3, 8, 7, 4, 3), ("11", 1, 0, 0, 0, 0)]
    assert run() == expected
    assert run() == expected  # a repeated run replaces its rows
    fixture = spark.sql(f"SELECT * FROM {database}.fixtures WHERE fixture_id = '11'").first()
    assert (fixture.fixture_venue_name, fixture.home_team_name, fixture.goals_home, fixture.goals_away) == ('The "Old", Park', "A\nB", "1", None)
    assert spark.table(f"{database}.lineups").where("player_id = 1").first().player_name == "O'N  é"
    rejects = spark.read.option("header", True).csv(f"{scratch}/staged/rejects")
    assert sorted(r.reason for r in rejects.collect()) == ["no_parameters", "status", "unreadable"]

    # a later week alone adds to the tables
    write(f"{scratch}/later", "fixture", response("2025-09-08", LEAGUE, [match(11)]))
    write(f"{scratch}/later", "statistic", response("2025-09-08", {"fixture": "11"}, []))
    write(f"{scratch}/later", "lineup", response("2025-09-08", {"fixture": "11"}, [lineup(1, [1], [2])]))
    later = run_extracts(spark, f"{scratch}/later", f"{scratch}/staged-later", f"{scratch}/warehouse", database)
    assert sorted(map(tuple, later.collect())) == [("10", 3, 8, 7, 0, 0), ("11", 2, 0, 0, 2, 1)]


def test_weeks_without_matches_change_nothing(spark, scratch):
    for kind, parameters in (("fixture", LEAGUE), ("statistic", {"fixture": "1"}), ("lineup", {"fixture": "1"})):
        write(f"{scratch}/responses", kind, response(W1, parameters, []))
    assert run_extracts(spark, f"{scratch}/responses", f"{scratch}/staged", f"{scratch}/warehouse") is None
    assert not os.path.exists(f"{scratch}/warehouse")


def test_a_name_stands_for_one_folder(spark, scratch, landed):
    database = f"extracts_{uuid.uuid4().hex[:8]}"
    run_extracts(spark, landed, f"{scratch}/staged", f"{scratch}/one", database)
    with pytest.raises(ValueError, match="is stored in"):
        run_extracts(spark, landed, f"{scratch}/staged", f"{scratch}/other", database)
