"""Incremental refresh: restarts and replays neither lose nor duplicate rows."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from matchflow.streaming.feeds import refresh_feeds
from matchflow.streaming.refresh import refresh_staged


def _land(spark, src_dir, dst, keep):
    """Copy the snapshots selected by ``keep`` of each staged table into
    ``dst``, one Parquet file per snapshot, as weekly extracts would land."""
    for t in ("staged_fixtures", "staged_statistics", "staged_lineups"):
        df = spark.read.parquet(f"{src_dir}/{t}.parquet").where(keep)
        for s in sorted(r.snapshot for r in df.select("snapshot").distinct().collect()):
            df.where(F.col("snapshot") == s).coalesce(1).write.mode("overwrite").parquet(f"{dst}/tmp-{t}-{s}")
            for f in spark.read.parquet(f"{dst}/tmp-{t}-{s}").inputFiles():
                shutil.copy(f.replace("file://", ""), f"{dst}/{t}-{s}.parquet")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_snapshot_in_many_files_or_part_folders_gives_the_same_tables(spark, small_dir, scratch):
    whole = refresh_staged(spark, small_dir, f"{scratch}/whole")
    for t in ("staged_fixtures", "staged_statistics", "staged_lineups"):
        spark.read.parquet(f"{small_dir}/{t}.parquet").repartition(80).write.parquet(f"{scratch}/split/{t}.parquet")
    split = refresh_staged(spark, f"{scratch}/split", f"{scratch}/pieces")  # more files than one micro-batch takes
    for name in ("fixtures", "statistics", "lineups"):
        stored = [getattr(tables, name).read().drop("batch_id") for tables in (whole, split)]
        assert _rows(stored[0]) == _rows(stored[1])
        assert _rows(getattr(whole, f"current_{name}")()) == _rows(getattr(split, f"current_{name}")())


def test_late_responses_add_to_their_snapshot(spark, small_dir, scratch):
    whole = refresh_feeds(spark, small_dir, f"{scratch}/whole")
    landing, warehouse = f"{scratch}/landing", f"{scratch}/pieces"
    for part in range(2):  # details land before and after the lists of their snapshot
        for feed in ("fixture_feed", "statistic_feed", "lineup_feed"):
            rows = spark.read.parquet(f"{small_dir}/{feed}.parquet")
            rows.where(F.pmod(F.xxhash64("request_id"), F.lit(2)) == part).write.parquet(f"{landing}/{feed}-{part}.parquet")
        pieces = refresh_feeds(spark, landing, warehouse)
    assert _rows(whole.current_fixtures()) == _rows(pieces.current_fixtures())
    assert _rows(whole.listed(whole.lineups.read(), "match_id")) == _rows(pieces.listed(pieces.lineups.read(), "match_id"))


def test_a_later_empty_list_replaces_older_details(spark, scratch):
    """Rows made up for this test."""
    fixtures = "fixture_id string, fixture_date string, fixture_venue_id string, fixture_venue_name string, fixture_venue_city string, " \
               "goals_home string, goals_away string, teams_home_id string, teams_home_name string, teams_away_id string, teams_away_name string, snapshot string"
    spark.createDataFrame([], fixtures).write.parquet(f"{scratch}/staged_fixtures.parquet")
    spark.createDataFrame([("1", "7", "A", "[{'type': 'x', 'value': 1}]", "w1"), ("1", "7", "A", "[]", "w2"), ("1", "8", "B", "[{'type': 'x', 'value': 2}]", "w1")],
                          "fixture string, team_id string, team_name string, statistics string, snapshot string").write.parquet(f"{scratch}/staged_statistics.parquet")
    one = "[{'player': {'id': 5}}]"
    rows = [("1", "7", one, "[]", "w1"), ("1.0", "7", "[]", None, "w2"), ("1", "8", one, "[]", "w1")]
    spark.createDataFrame([(*r, *[None] * 6) for r in rows], "fixture string, team_id string, start_xi string, substitutes string, snapshot string, formation string, "
                          "team_name string, team_logo string, coach_id string, coach_name string, coach_photo string").write.parquet(f"{scratch}/staged_lineups.parquet")
    tables = refresh_staged(spark, scratch, f"{scratch}/warehouse")
    assert [r.team_id for r in tables.current_statistics().collect()] == ["8"]
    assert [r.team_id for r in tables.current_lineups().collect()] == [8]
    assert tables.statistics.read().count() == tables.lineups.read().count() == 2
