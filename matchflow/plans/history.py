"""Match history across weekly snapshots: keyed upserts, versions (SCD type 2),
change capture and late score corrections.

Each staged match row is one observation of a match in one snapshot. All
jobs reduce the staged table to one row per (match, snapshot) with typed
tracked values, then compare each observation with the previous one of the
same match (a window partitioned by match id; a match has at most one row
per snapshot, so partitions stay small).

``fixtures_upsert`` keeps a stored table of matches and merges any number of
snapshots into it in one pass; snapshots that it holds already change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions import clean_text, read_int, read_kickoff, read_long
from matchflow.sources.tables import load_table, run_dir
from matchflow.sources.warehouse import WarehouseTable

TRACKED = ("status", "kickoff", "venue_id", "referee", "goals_home", "goals_away")
UPSERT_VALUES = ("kickoff", "status", "venue_id", "referee", "home_team_id", "away_team_id",
                 "goals_home", "goals_away")
MATCH_STATE_SCHEMA = (
    "fixture_id BIGINT, kickoff TIMESTAMP, status STRING, venue_id BIGINT, referee STRING, "
    "home_team_id BIGINT, away_team_id BIGINT, goals_home INT, goals_away INT, "
    "first_snapshot STRING, changed_snapshot STRING, last_snapshot STRING")
MATCH_VERSIONS_SCHEMA = (
    "fixture_id BIGINT, valid_from STRING, valid_to STRING, is_current BOOLEAN, status STRING, "
    "kickoff TIMESTAMP, venue_id BIGINT, referee STRING, goals_home INT, goals_away INT")


def observations(staged_fixtures: DataFrame) -> DataFrame:
    """One typed row per (fixture_id, snapshot); rows equal in both are copies."""
    typed = staged_fixtures.select(
        read_long("fixture_id").alias("fixture_id"), "snapshot",
        F.col("fixture_status_short").alias("status"),
        read_kickoff("fixture_date").alias("kickoff"),
        read_long("fixture_venue_id").alias("venue_id"),
        clean_text("fixture_referee").alias("referee"),
        read_long("teams_home_id").alias("home_team_id"),
        read_long("teams_away_id").alias("away_team_id"),
        read_int("goals_home").alias("goals_home"),
        read_int("goals_away").alias("goals_away"))
    return typed.where(F.col("fixture_id").isNotNull()).dropDuplicates(["fixture_id", "snapshot"])


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _values_differ(cur: dict[str, Column], prev: dict[str, Column], names) -> Column:
    out = F.lit(False)
    for n in names:
        out = out | ~_same(cur[n], prev[n])
    return out


def _by_match() -> Window:
    return Window.partitionBy("fixture_id").orderBy("snapshot")


def merged(table: DataFrame, staged_fixtures: DataFrame) -> DataFrame:
    """The match table after merging staged snapshots, oldest first.

    ``table`` has the columns of ``MATCH_STATE_SCHEMA``. Its row of a match counts
    as the observation of ``last_snapshot``; only newer ones are merged. New
    matches are inserted, and ``changed_snapshot`` moves when values differ
    (nulls equal).
    """
    stored = table.withColumnRenamed("last_snapshot", "snapshot").withColumn("_stored", F.lit(True))
    new = (observations(staged_fixtures).select("fixture_id", "snapshot", *UPSERT_VALUES)
           .withColumn("_stored", F.lit(False)))
    known = F.max(F.when(F.col("_stored"), F.col("snapshot"))).over(Window.partitionBy("fixture_id"))
    rows = (stored.unionByName(new, allowMissingColumns=True).withColumn("_known", known)
            .where(F.col("_stored") | F.col("_known").isNull() | (F.col("snapshot") > F.col("_known"))))
    w = _by_match()
    differs = _values_differ({n: F.col(n) for n in UPSERT_VALUES}, {n: F.lag(n).over(w) for n in UPSERT_VALUES},
                             UPSERT_VALUES)
    changed = (F.when(F.col("_stored"), F.col("changed_snapshot"))
                .when((F.row_number().over(w) == 1) | differs, F.col("snapshot")))
    agg = rows.withColumn("_changed", changed).groupBy("fixture_id").agg(
        F.max_by(F.struct(*UPSERT_VALUES), "snapshot").alias("v"),
        F.min(F.coalesce("first_snapshot", "snapshot")).alias("first_snapshot"),
        F.max("_changed").alias("changed_snapshot"), F.max("snapshot").alias("last_snapshot"))
    return agg.select("fixture_id", "v.*", "first_snapshot", "changed_snapshot", "last_snapshot")


def fixtures_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the staged snapshots into the stored ``match_state`` table; returns its rows.

    The merged rows are written to a new folder first, since the table cannot
    be replaced while it is read.
    """
    table = WarehouseTable(spark, f"{warehouse or run_dir(spark, 'warehouse')}/match_state", MATCH_STATE_SCHEMA).ensure()
    path = run_dir(spark, "upsert")
    merged(table.read(), load_table(spark, data_dir, "staged_fixtures")).write.parquet(path)
    table.replace(spark.read.parquet(path))
    return table.read().drop("last_snapshot")


def match_versions(staged_fixtures: DataFrame) -> DataFrame:
    """One row per version of every match: runs of consecutive snapshots with
    equal tracked values, with validity range and current flag."""
    obs = observations(staged_fixtures)
    w = _by_match()
    cur = {n: F.col(n) for n in TRACKED}
    prev = {n: F.lag(n).over(w) for n in TRACKED}
    starts = (obs.withColumn("_new", (F.row_number().over(w) == 1) | _values_differ(cur, prev, TRACKED))
                 .where("_new"))
    nxt = F.lead("snapshot").over(_by_match())
    return starts.select(
        "fixture_id", F.col("snapshot").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), *TRACKED)


def fixture_history_scd2(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write all match versions to the stored ``match_versions`` table; returns its rows."""
    table = WarehouseTable(spark, f"{warehouse or run_dir(spark, 'warehouse')}/match_versions", MATCH_VERSIONS_SCHEMA)
    table.replace(match_versions(load_table(spark, data_dir, "staged_fixtures")))
    return table.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the matches that are new or changed since their previous snapshot."""
    obs = observations(load_table(spark, data_dir, "staged_fixtures"))
    w = _by_match()
    first = F.row_number().over(w) == 1
    diffs = F.array(*[F.when(~_same(F.col(n), F.lag(n).over(w)), F.lit(n)) for n in sorted(TRACKED)])
    rows = obs.select("snapshot", "fixture_id", first.alias("_first"),
                      F.filter(diffs, lambda x: x.isNotNull()).alias("_diff"))
    return (rows.where(F.col("_first") | (F.size("_diff") > 0))
                .select("snapshot", "fixture_id",
                        F.when(F.col("_first"), "new").otherwise("changed").alias("change"),
                        F.when(F.col("_first"), F.array().cast("array<string>"))
                         .otherwise(F.col("_diff")).alias("changed_columns")))


def late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose final score changed after it was first staged as played."""
    obs = observations(load_table(spark, data_dir, "staged_fixtures"))
    res = obs.where((F.col("status") == "FT") & F.col("goals_home").isNotNull()
                    & F.col("goals_away").isNotNull())
    w = _by_match()
    score = F.struct("goals_home", "goals_away")
    changed = F.coalesce(score != F.lag(score).over(w), F.lit(False))
    marked = res.select("fixture_id", "snapshot", "goals_home", "goals_away", changed.alias("_c"))
    agg = marked.groupBy("fixture_id").agg(
        F.min_by(F.struct("snapshot", "goals_home", "goals_away"), "snapshot").alias("f"),
        F.max_by(F.struct("snapshot", "goals_home", "goals_away"), "snapshot").alias("l"),
        F.count_if("_c").cast("int").alias("changes"))
    return (agg.where((F.col("f.goals_home") != F.col("l.goals_home"))
                      | (F.col("f.goals_away") != F.col("l.goals_away")))
               .select("fixture_id",
                       F.col("f.snapshot").alias("first_snapshot"),
                       F.col("f.goals_home").alias("first_home"), F.col("f.goals_away").alias("first_away"),
                       F.col("l.snapshot").alias("final_snapshot"),
                       F.col("l.goals_home").alias("final_home"), F.col("l.goals_away").alias("final_away"),
                       "changes"))


__all__ = ["fixtures_upsert", "fixture_history_scd2", "snapshot_changes", "late_results"]
