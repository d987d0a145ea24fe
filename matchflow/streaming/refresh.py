"""Incremental refresh of the warehouse tables with Structured Streaming.

Staged extracts (or landed feed responses) arrive as files. A file stream
reads only files it has not committed yet (the checkpoint records them), and
``foreachBatch`` writes each batch's rows into the **partition of its own
micro-batch**, tagged with their snapshot. Processing a batch again replaces
what that batch wrote and nothing else, so the tables hold the same rows however
a snapshot's files are spread over batches, and after a stop and restart at any
point, with or without new files.

Readers see the current state through views that take, for every key, the
rows of its greatest snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions import read_int
from matchflow.operators.relational import latest_rows
from matchflow.plans.tables import (
    FIXTURES_SCHEMA,
    LINEUPS_SCHEMA,
    STATISTICS_SCHEMA,
    fixtures_rows,
    lineups_rows,
    statistics_rows,
)
from matchflow.sources.tables import run_dir
from matchflow.sources.warehouse import WarehouseTable


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A file stream over table ``name`` in ``folder``: every Parquet file, or
    folder of part files, whose own name starts with the table's."""
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", 64)
            .parquet(path))


def run_available(stream: DataFrame, batch_fn, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(batch_fn)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def batch_table(spark: SparkSession, path: str, schema_ddl: str) -> WarehouseTable:
    """A table of snapshot rows whose partitions are the micro-batches that wrote them."""
    return WarehouseTable(spark, path, schema_ddl + ", snapshot_id STRING, batch_id BIGINT", partition_by=("batch_id",))


class SnapshotTables:
    """The three warehouse tables, tagged by ``snapshot_id`` and partitioned by micro-batch."""

    def __init__(self, spark: SparkSession, warehouse: str):
        w = warehouse.rstrip("/")
        self.warehouse = w
        self.fixtures = batch_table(spark, f"{w}/fixtures", FIXTURES_SCHEMA)
        self.statistics = batch_table(spark, f"{w}/statistics", STATISTICS_SCHEMA + ", team_id STRING")
        self.lineups = batch_table(spark, f"{w}/lineups", LINEUPS_SCHEMA)
        # which snapshots brought a list for a match and team, as an empty list leaves no other trace
        self.statistics_seen = batch_table(spark, f"{w}/seen/statistics", "fixture STRING, team_id STRING")
        self.lineups_seen = batch_table(spark, f"{w}/seen/lineups", "match_id INT, team_id INT")

    def current_fixtures(self) -> DataFrame:
        """Per fixture_id, its row from the greatest snapshot (copies collapse)."""
        f = self.fixtures.read().drop("batch_id")
        cols = [c for c in f.columns if c != "fixture_id"]
        return latest_rows(f, ["fixture_id"], "snapshot_id", cols).select(*f.columns)

    def current_statistics(self) -> DataFrame:
        """Per (fixture, team_id), the statistics rows of its greatest snapshot; none if that brought an empty list."""
        return _of_last_snapshot(self.statistics, self.statistics_seen, ["fixture", "team_id"])

    def current_lineups(self) -> DataFrame:
        """Per (match_id, team_id), the player rows of its greatest snapshot; none if that brought empty lists."""
        return _of_last_snapshot(self.lineups, self.lineups_seen, ["match_id", "team_id"])


def _of_last_snapshot(rows: WarehouseTable, seen: WarehouseTable, keys: list[str]) -> DataFrame:
    last = seen.read().groupBy(*keys).agg(F.max("snapshot_id").alias("snapshot_id"))
    return rows.read().drop("batch_id").join(last, [*keys, "snapshot_id"], "left_semi")


def _tagged_by_snapshot(rule, *keep: str):
    def apply(batch: DataFrame) -> DataFrame:
        return rule(batch, keep=["snapshot", *keep]).withColumnRenamed("snapshot", "snapshot_id")
    return apply


def refresh_staged(spark: SparkSession, staged_dir: str, warehouse: str,
                   checkpoint: str | None = None) -> SnapshotTables:
    """Bring the three tables up to date with the staged extracts in ``staged_dir``.

    Each staged table is a file stream; every micro-batch is transformed by
    the table rules and written into the partition of its own number.
    """
    tables = SnapshotTables(spark, warehouse)
    ck = (checkpoint or f"{tables.warehouse}/_checkpoints").rstrip("/")

    def seen(*keys: Column):
        return lambda batch: batch.select(*keys, F.col("snapshot").alias("snapshot_id")).distinct()

    jobs = (
        ("staged_fixtures", {tables.fixtures: _tagged_by_snapshot(fixtures_rows)}),
        ("staged_statistics", {
            tables.statistics: _tagged_by_snapshot(lambda d, keep: statistics_rows(d, 8, keep=keep), "team_id"),
            tables.statistics_seen: seen(F.col("fixture"), F.col("team_id"))}),
        ("staged_lineups", {
            tables.lineups: _tagged_by_snapshot(lineups_rows),
            tables.lineups_seen: seen(read_int("fixture").alias("match_id"), read_int("team_id").alias("team_id"))}),
    )
    for name, rules in jobs:
        def write_batch(batch: DataFrame, batch_id: int, rules=rules) -> None:
            for table, rule in rules.items():
                table.replace_partitions(rule(batch).withColumn("batch_id", F.lit(batch_id)))
        for table in rules:
            table.ensure()
        run_available(table_stream(spark, staged_dir, name), write_batch, f"{ck}/{name}")
    return tables


def refresh_incremental(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh the tables from the staged extracts of ``data_dir`` and return
    the current fixtures view (one row per fixture_id, with snapshot_id)."""
    wh = warehouse or run_dir(spark, "refresh")
    return refresh_staged(spark, data_dir, wh).current_fixtures()
