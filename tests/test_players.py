"""Spells and latest details of players, and what their jobs sort and read."""

from __future__ import annotations

from datetime import datetime

from matchflow.plans.lineups import player_dimension, player_team_history


def _season(spark, folder):
    """Three matches, made up for these tests: player 1 moves from team 7 to 8 and is listed twice in one lineup."""
    fixtures = [(str(i), "a", f"2024-0{i}-01T12:00:00+00:00") for i in (1, 2, 3)]
    spark.createDataFrame(fixtures, "fixture_id string, snapshot string, fixture_date string").write.parquet(f"{folder}/staged_fixtures.parquet")

    def players(*listed):
        return str([{"player": {"id": i, "name": name, "number": 4, "pos": "M"}} for i, name in listed])

    lineups = [("1", "7", "a", players((1, "Ann"), (2, "Bo")), players((1, "Ann"))), ("2", "7", "a", players((1, "Ann"), (None, "?")), "[]"),
               ("3", "8", "a", "[]", players((1, "Ann O'N"))), ("4", "8", "a", players((1, "x")), "[]"), ("1", "8", "a", "no list", players((3, "Cy")))]
    spark.createDataFrame(lineups, "fixture string, team_id string, snapshot string, start_xi string, substitutes string") \
        .write.parquet(f"{folder}/staged_lineups.parquet")


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_spells_count_a_lineup_once(spark, scratch):
    _season(spark, scratch)
    spells = player_team_history(spark, scratch)
    first, second, third = (datetime(2024, m, 1, 12) for m in (1, 2, 3))
    assert sorted(map(tuple, spells.select("player_id", "spell_no", "team_id", "spell_start", "spell_end", "matches").collect())) == [
        (1, 1, 7, first, second, 2), (1, 2, 8, third, third, 1), (2, 1, 7, first, first, 1), (3, 1, 8, first, first, 1)]
    assert _plan(spells).count("Aggregate [player_id") == 1  # listings are not collected to find repeated ones


def test_latest_details_are_found_in_pieces_of_bounded_size(spark, scratch):
    _season(spark, scratch)
    players = player_dimension(spark, scratch)
    assert sorted(tuple(r)[:2] + (r.team_id, r.listings) for r in players.collect()) == [(1, "Ann O'N", 8, 4), (2, "Bo", 7, 1), (3, "Cy", 8, 1)]
    assert "RebalancePartitions" in _plan(players)
