"""The compacted table under stops, replays and late rows. All rows are made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from matchflow.sources.tables import load_table
from matchflow.streaming.compaction import CompactedTable, compacted_lineups, lineup_rows, listed_players, refresh_lineups

SCHEMA = "k long, at long, v string"


class Stopped(Exception):
    pass


def latest(rows):
    best = {}
    for k, at, v in rows:
        if k not in best or at > best[k][0]:
            best[k] = at, v
    return sorted((k, *b) for k, b in best.items())


def held(table):
    return sorted(map(tuple, table.current().collect()))


def test_any_stop_leaves_the_same_rows(spark, scratch, monkeypatch):
    rng, rows = random.Random(1), []
    table = CompactedTable(spark, f"{scratch}/table", SCHEMA, ["k"], ["at"], slots=3)
    steps = ["write", "write", "stopped fold", "write", "fold", "write", "clear", "stopped clear", "write", "write", "write", "write", "fold", "clear"]
    batch = 0
    for step in steps:
        if step == "write":
            new = [(rng.randrange(6), rng.randrange(10**6), str(rng.random())) for _ in range(4)]
            for _ in range(2):  # the second time as after a restart
                table.write(spark.createDataFrame(new, SCHEMA), batch)
            rows += new
            batch += 1
        elif step.startswith("stopped"):
            with monkeypatch.context() as m:
                def stop(*_):
                    raise Stopped
                m.setattr(table.folds if step == "stopped fold" else table.pieces, "append" if step == "stopped fold" else "replace_partitions", stop)
                with pytest.raises(Stopped):
                    table.fold() if step == "stopped fold" else table.clear()
        else:
            getattr(table, step)()
        assert held(table) == latest(rows), step
    assert table.base.read().where("batch >= 0").count() == len(latest(rows))
    assert table.pieces.read().where("batch >= 0").count() == 0  # replaced rows are gone
    table.write(spark.createDataFrame(rows[:4], SCHEMA), batch)  # older rows change nothing
    assert held(table) == latest(rows)


def test_empty_batches(spark, scratch):
    table = CompactedTable(spark, f"{scratch}/table", SCHEMA, ["k"], ["at"], slots=2)
    for batch in range(4):
        table.write(spark.createDataFrame([], SCHEMA), batch)
    table.fold()
    table.clear()
    assert held(table) == []


def test_lineups_in_pieces_equal_those_of_the_whole_feed(spark, small_dir, scratch):
    feed = load_table(spark, small_dir, "lineup_feed")
    landing = f"{scratch}/landing"
    for part in range(4):
        feed.where(F.pmod(F.xxhash64("request_id"), F.lit(4)) == part).write.parquet(f"{landing}/lineup_feed-{part}.parquet")
        pieces = refresh_lineups(spark, landing, f"{scratch}/table", slots=2)
    whole = sorted(map(str, compacted_lineups(spark, small_dir).collect()))
    assert sorted(map(str, listed_players(pieces.current()).collect())) == whole
    rows = lineup_rows(feed)
    last = rows.groupBy("fixture_id").agg(F.max(F.struct("landed_at", "request_id")).alias("o")).select("fixture_id", "o.request_id")
    assert sorted(map(str, listed_players(rows.join(last, ["fixture_id", "request_id"])).collect())) == whole
