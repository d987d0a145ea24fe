"""Inputs that jobs must get through: constant statistics, clean tables, impossible dates, odd key names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchflow.functions.literals import decode_literal
from matchflow.operators.components import connected_components
from matchflow.operators.nested import variant_schema_to_ddl
from matchflow.plans import feeds, graphs, quality


def test_components_follow_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    hub = [(100, i) for i in range(101, 180)]
    edges = spark.createDataFrame([*chain, *hub, (5, 5), (7, 6), (6, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    expected = {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 180)} | {5: 5, 6: 6, 7: 6}
    assert found == expected


def test_key_names_keep_type_words():
    ddl = variant_schema_to_ddl("OBJECT<AVOIDED: BIGINT, VOID: ARRAY<OBJECT<x: VOID>>, y: VARIANT>")
    assert ddl == "STRUCT<`AVOIDED`: BIGINT,`VOID`: ARRAY<STRUCT<`x`: STRING>>,`y`: STRING>"


def test_text_after_a_list_is_not_decoded(spark):
    cells = spark.createDataFrame([("[{'a': 1}]",), ("[{'a': 1}] rest",)], "cell string")
    assert [r[0] is None for r in cells.select(decode_literal("cell", "array<struct<a:int>>")).collect()] == [False, True]


def _with(spark, source, folder, table, change):
    for t in ("staged_fixtures", "staged_statistics", "staged_lineups", "fixture_feed", "statistic_feed", "lineup_feed"):
        rows = spark.read.parquet(f"{source}/{t}.parquet")
        (change(rows) if t == table else rows).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_validation_without_any_issue(spark, small_dir, scratch):
    folder = _with(spark, small_dir, f"{scratch}/clean", "staged_lineups", lambda rows: rows.limit(0))
    assert quality.lineup_validation(spark, folder).count() == 0


def test_no_valid_match_response_changes_no_table(spark, small_dir, scratch):
    warehouse = f"{scratch}/warehouse"
    feeds.feeds_to_tables(spark, small_dir, warehouse=warehouse)
    before = spark.read.parquet(f"{warehouse}/lineups").count()
    folder = _with(spark, small_dir, f"{scratch}/refused", "fixture_feed", lambda rows: rows.withColumn("status", F.lit(429)))
    with pytest.raises(ValueError, match="no valid match response"):
        feeds.feeds_to_tables(spark, folder, warehouse=warehouse)
    assert before > 0 and spark.read.parquet(f"{warehouse}/lineups").count() == before


def test_pagerank_must_converge(spark, small_dir):
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        graphs.team_pagerank(spark, small_dir, max_iterations=2)
