"""Weekly volumes and season pace. All rows are made up for these tests, but for the comparison on the small tables."""

from __future__ import annotations

from collections import Counter

from matchflow.plans.trends import known_matches, season_pace_of, snapshot_volume_trend, volume_trend_of
from matchflow.sources.tables import STAGED_TABLES, load_table


def test_weeks_without_extract_are_listed(spark):
    fixtures = spark.createDataFrame([("1", "2024-08-05", "NS"), ("1.0", "2024-08-19", "FT"), ("2", "2024-08-19", "FT"), ("2", "2024-08-19", "FT"),
                                      ("3", "2024-08-19", "PST"), ("2", "2024-08-26", "FT")], "fixture_id string, snapshot string, fixture_status_short string")
    statistics = spark.createDataFrame([("1", "2024-08-19"), (" 1 ", "2024-08-19"), ("2.0", "2024-08-26")], "fixture string, snapshot string")
    lineups = spark.createDataFrame([("2", "2024-07-29")], "fixture string, snapshot string")
    found = volume_trend_of({"staged_fixtures": fixtures, "staged_statistics": statistics, "staged_lineups": lineups}).collect()
    weeks = ("2024-07-29", "2024-08-05", "2024-08-12", "2024-08-19", "2024-08-26")
    assert len(found) == 15
    rows = {(r.table_name, r.snapshot): tuple(r)[2:] for r in found}
    assert [rows["staged_fixtures", w] for w in weeks] == [(0, 0, None, None), (1, 1, 0, None), (0, 0, 1, None), (4, 3, 0, None), (1, 1, 4, None)]
    assert [rows["staged_statistics", w] for w in weeks] == [(0, 0, None, 0), (0, 0, 0, 0), (0, 0, 0, 0), (2, 1, 0, 1), (1, 1, 2, 0)]
    assert [rows["staged_lineups", w] for w in weeks] == [(1, 1, None, 0), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0)]


def test_volumes_add_up(spark, small_dir):
    found = snapshot_volume_trend(spark, small_dir).collect()
    for name in STAGED_TABLES:
        assert sum(r.rows for r in found if r.table_name == name) == load_table(spark, small_dir, name).count()


STATE = "fixture_id long, league_id long, season int, timestamp long, home_id long, away_id long, goals_home int, goals_away int, played boolean"


def test_pace_after_as_many_matches(spark):
    now = [(1, 5, 2025, 10, 1, 2, 2, 0, True), (2, 5, 2025, 20, 1, 3, 1, 1, True), (3, 5, 2025, 30, 1, 2, None, None, False)]
    before = [(11, 5, 2024, 3, 1, 2, 0, 4, True), (12, 5, 2024, 1, 2, 1, 0, 1, True), (13, 5, 2024, 1, 4, 1, 1, 1, True),  # equal times: by id
              (14, 5, 2023, 1, 3, 1, 1, 1, True), (15, 6, 2024, 1, 3, 1, 1, 1, True)]
    found = {(r.league_id, r.team_id): tuple(r)[2:] for r in season_pace_of(spark.createDataFrame(now + before, STATE)).collect()}
    assert found == {
        (5, 1): (2025, 2, 4, 2, 2, 4, 1), (5, 2): (2025, 1, 0, -2, 1, 0, -1), (5, 3): (2025, 1, 1, 0, 0, None, None),
        (6, 1): (2024, 1, 1, 0, 0, None, None), (6, 3): (2024, 1, 1, 0, 0, None, None)}


def test_pace_of_a_team_with_a_shorter_previous_season(spark):
    rows = [(i, 5, 2025, i, 1, 2, 1, 0, True) for i in range(3)] + [(9, 5, 2024, 1, 2, 1, 1, 0, True)]
    found = {r.team_id: tuple(r)[3:] for r in season_pace_of(spark.createDataFrame(rows, STATE)).collect()}
    assert found == {1: (3, 9, 3, 1, 0, -1), 2: (3, 0, -3, 1, 3, 1)}


def test_the_feed_goes_before_the_history(spark, small_dir):
    staged, feed = load_table(spark, small_dir, "staged_fixtures"), load_table(spark, small_dir, "fixture_feed")
    ids = Counter(r.fixture_id for r in known_matches(staged, feed).select("fixture_id").collect())
    assert max(ids.values()) == 1
    assert known_matches(staged, feed).where("season = 2025").count() > 0
