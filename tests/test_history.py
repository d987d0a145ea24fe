"""Stored match tables: snapshots merged at once, one by one and again; versions; numbering of keys."""

from __future__ import annotations

from matchflow.operators.relational import KEY_BLOCK, ordered_keys
from matchflow.plans import history

COLUMNS = ("fixture_id", "snapshot", "fixture_status_short", "fixture_date", "fixture_venue_id", "fixture_referee",
           "teams_home_id", "teams_away_id", "goals_home", "goals_away")


def staged(spark, folder, rows):
    """Made-up staged matches of (match, snapshot, status, home goals), written as the table of a data folder."""
    full = [(m, snap, status, "2024-05-01T20:00:00+00:00", None, " Ref ", "1", "2.0", goals, goals and "0")
            for m, snap, status, goals in rows]
    spark.createDataFrame(full, ", ".join(f"{c} string" for c in COLUMNS)).write.parquet(f"{folder}/staged_fixtures.parquet")
    return folder


ROWS = [("7", "2024-01-01", "NS", None), ("7.0", "2024-01-08", "FT", "1"), ("7", "2024-01-08", "FT", "1"),
        ("7", "2024-01-15", "FT", "1"), ("8", "2024-01-08", "NS", None), ("8", "2024-01-15", "PST", None),
        ("8", "2024-01-22", "NS", None), (None, "2024-01-22", "NS", None)]
STATE = {(7, "FT", 1, "2024-01-01", "2024-01-08"), (8, "NS", None, "2024-01-08", "2024-01-22")}


def state(table):
    rows = table.select("fixture_id", "status", "goals_home", "first_snapshot", "changed_snapshot").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_merge_of_all_snapshots(spark, scratch):
    data = staged(spark, f"{scratch}/in", ROWS)
    assert state(history.fixtures_upsert(spark, data, f"{scratch}/out")) == STATE
    assert state(history.fixtures_upsert(spark, data, f"{scratch}/out")) == STATE


def test_merge_in_steps(spark, scratch):
    for snapshot in sorted({r[1] for r in ROWS}):
        data = staged(spark, f"{scratch}/{snapshot}", [r for r in ROWS if r[1] == snapshot])
        table = history.fixtures_upsert(spark, data, f"{scratch}/out")
    assert state(table) == STATE
    old = history.fixtures_upsert(spark, f"{scratch}/2024-01-01", f"{scratch}/out")
    assert state(old) == STATE


def test_versions_are_stored(spark, scratch):
    history.fixture_history_scd2(spark, staged(spark, f"{scratch}/in", ROWS), f"{scratch}/out")
    rows = spark.read.parquet(f"{scratch}/out/match_versions").select("fixture_id", "valid_from", "valid_to", "is_current", "status")
    assert sorted(map(tuple, rows.collect())) == [
        (7, "2024-01-01", "2024-01-08", False, "NS"), (7, "2024-01-08", None, True, "FT"),
        (8, "2024-01-08", "2024-01-15", False, "NS"), (8, "2024-01-15", "2024-01-22", False, "PST"),
        (8, "2024-01-22", None, True, "NS")]


def test_keys_are_numbered_across_blocks(spark):
    keys = [5, -3, KEY_BLOCK, KEY_BLOCK - 1, 7 * KEY_BLOCK + 2, 0]
    numbered = ordered_keys(spark.createDataFrame([(k,) for k in keys], "k long"), "k").collect()
    assert sorted((r.position, r.k) for r in numbered) == list(enumerate(sorted(keys), 1))
