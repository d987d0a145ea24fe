"""Generic reshaping applied to the project's own tables: decoding literal
text columns, flattening completely, caller SQL over aliased inputs, and
struct expansion and list explosion on a landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.nested import (
    decode_nested_columns,
    expand_struct,
    explode_keep_empty,
    unnest_all,
)
from matchflow.operators.relational import sql_transform
from matchflow.sources.tables import load_table

# Staged volume per snapshot, written with derived tables over three inputs
# bound to aliases, in the style of the legacy SQL jobs.
SNAPSHOT_VOLUME_SQL = """
SELECT f.snapshot, f.matches, f.match_rows,
       coalesce(s.statistics_rows, 0) AS statistics_rows,
       coalesce(l.lineup_rows, 0) AS lineup_rows
FROM (SELECT snapshot, count(DISTINCT fixture_id) AS matches, count(*) AS match_rows
      FROM {fixtures} GROUP BY snapshot) f
LEFT JOIN (SELECT snapshot, count(*) AS statistics_rows FROM {statistics} GROUP BY snapshot) s
  ON s.snapshot = f.snapshot
LEFT JOIN (SELECT snapshot, count(*) AS lineup_rows FROM {lineups} GROUP BY snapshot) l
  ON l.snapshot = f.snapshot
"""


DETAIL_TABLES = ("staged_lineups", "staged_statistics")


def decoded_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lineups and statistics with their literal-encoded lists decoded to
    typed values; ``staged_table`` names each row's table."""
    lineups, statistics = (decode_nested_columns(load_table(spark, data_dir, t)).withColumn("staged_table", F.lit(t))
                           for t in DETAIL_TABLES)
    return lineups.unionByName(statistics, allowMissingColumns=True)


def flattened_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lineups and statistics decoded, then flattened until nothing nested
    remains. Starters and substitutes of a lineup are flattened one list at a
    time, so that their players add up instead of multiplying."""
    lineups = decode_nested_columns(load_table(spark, data_dir, "staged_lineups"))
    lists = ("start_xi", "substitutes")
    parts = [unnest_all(lineups.drop(other)).withColumn("staged_table", F.lit("staged_lineups"))
             for other in reversed(lists)]
    statistics = unnest_all(decode_nested_columns(load_table(spark, data_dir, "staged_statistics")))
    out = statistics.withColumn("staged_table", F.lit("staged_statistics"))
    for part in parts:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def snapshot_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller SQL over the three staged tables bound to aliases."""
    return sql_transform(spark, SNAPSHOT_VOLUME_SQL,
                         fixtures=load_table(spark, data_dir, "staged_fixtures"),
                         statistics=load_table(spark, data_dir, "staged_statistics"),
                         lineups=load_table(spark, data_dir, "staged_lineups"))


def statistic_feed_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistic feed with its ``parameters`` struct expanded into columns."""
    return expand_struct(load_table(spark, data_dir, "statistic_feed"), "parameters")


def statistic_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistic feed with one row per response item, one null row for empty lists."""
    return explode_keep_empty(load_table(spark, data_dir, "statistic_feed"), "response")
