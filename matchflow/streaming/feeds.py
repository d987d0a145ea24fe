"""Streaming jobs over the landed feeds.

Each job reads a landed feed as a file stream and keeps per-key state in
Spark's checkpointed state store (a streaming aggregation in update mode).
Every micro-batch's changed keys are written by ``foreachBatch`` into a
**keyed log**: a table partitioned by batch id, written with dynamic partition
overwrite, so replaying a batch after a failure rewrites the same partition.
The current table is, per key, the row of the greatest batch id.

Orders that decide "latest" are data values (landed_at, request_id), never
arrival order, so late or repeated deliveries cannot override newer data.
At scale the state store should be RocksDB
(``spark.sql.streaming.stateStore.providerClass``) and the logs compacted
periodically; both are deployment settings, not code changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions import read_kickoff, read_long
from matchflow.operators.relational import latest_rows, reject_reason, valid_response
from matchflow.plans.feeds import feed_fixture_rows, feed_lineup_rows, feed_statistics_rows
from matchflow.plans.tables import FIXTURES_SCHEMA, LINEUPS_SCHEMA, STATISTICS_SCHEMA
from matchflow.sources.tables import run_dir
from matchflow.streaming.refresh import batch_table, run_available, table_stream


class KeyedLog:
    """A keyed table kept as an idempotent log of micro-batch updates."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write(self, updates: DataFrame, batch_id: int) -> None:
        (updates.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def _all(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def exists(self) -> bool:
        try:
            self._all().limit(0).collect()
            return True
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    def current(self, before: int | None = None) -> DataFrame:
        """Per key, the row of the greatest batch id (only batches < ``before``)."""
        log = self._all()
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        cols = [c for c in log.columns if c not in self.keys]
        return latest_rows(log, self.keys, "batch_id", cols).drop("batch_id")


def _run(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
         mode: str = "update") -> None:
    q = (stream.writeStream.outputMode(mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _feed_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return table_stream(spark, data_dir, table)


def _order() -> F.Column:
    return F.struct("landed_at", "request_id")


# --------------------------------------------------------------------------- latest match states

def match_states(fixture_feed_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per match, its item from the valid response with
    the greatest (landed_at, request_id)."""
    items = (fixture_feed_stream.where(valid_response())
             .select("landed_at", "request_id", F.explode("response").alias("item")))
    i = F.col("item")
    state = F.struct(
        i["league"]["id"].alias("league_id"), i["league"]["season"].alias("season"),
        i["fixture"]["status"]["short"].alias("status"), i["fixture"]["date"].alias("date"),
        i["teams"]["home"]["id"].alias("home_id"), i["teams"]["away"]["id"].alias("away_id"),
        i["goals"]["home"].alias("goals_home"), i["goals"]["away"].alias("goals_away"),
        "landed_at", "request_id")
    rows = items.select(i["fixture"]["id"].alias("fixture_id"), state.alias("s"), _order().alias("o"))
    return (rows.where(F.col("fixture_id").isNotNull())
                .groupBy("fixture_id").agg(F.max_by("s", "o").alias("s")))


def streaming_latest_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest known state and score of every match, maintained from the
    landed match feed read as a stream."""
    base = (out_dir or run_dir(spark, "latest-scores")).rstrip("/")
    log = KeyedLog(spark, f"{base}/current", ["fixture_id"])
    _run(match_states(_feed_stream(spark, data_dir, "fixture_feed")),
         lambda df, bid: log.write(df, bid), f"{base}/_checkpoint")
    cur = log.current()
    return cur.select("fixture_id", F.col("s.league_id").alias("league_id"),
                      F.col("s.status").alias("status"), read_kickoff(F.col("s.date")).alias("kickoff"),
                      F.col("s.goals_home").alias("goals_home"), F.col("s.goals_away").alias("goals_away"),
                      F.col("s.landed_at").alias("landed_at"), F.col("s.request_id").alias("request_id"))


# --------------------------------------------------------------------------- standings with retraction

_STANDING_COLS = ("played", "won", "drawn", "lost", "goals_for", "goals_against", "points")


def _contributions(states: DataFrame, sign: int) -> DataFrame:
    """Standings contributions of finished matches (two rows each), times ``sign``."""
    s = F.col("s")
    done = states.where((s["status"] == "FT") & s["goals_home"].isNotNull() & s["goals_away"].isNotNull())
    sides = F.array(
        F.struct(s["home_id"].alias("team_id"), s["goals_home"].alias("gf"), s["goals_away"].alias("ga")),
        F.struct(s["away_id"].alias("team_id"), s["goals_away"].alias("gf"), s["goals_home"].alias("ga")))
    rows = done.select(s["league_id"].alias("league_id"), s["season"].alias("season"), F.inline(sides))
    gf, ga = F.col("gf"), F.col("ga")
    return rows.select(
        "league_id", "season", "team_id",
        F.lit(sign).cast("bigint").alias("played"),
        (F.when(gf > ga, 1).otherwise(0) * sign).cast("bigint").alias("won"),
        (F.when(gf == ga, 1).otherwise(0) * sign).cast("bigint").alias("drawn"),
        (F.when(gf < ga, 1).otherwise(0) * sign).cast("bigint").alias("lost"),
        (gf * sign).cast("bigint").alias("goals_for"),
        (ga * sign).cast("bigint").alias("goals_against"),
        (F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0) * sign).cast("bigint").alias("points"))


def streaming_standings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """League standings kept current from the landed match feed read as a stream.

    Each micro-batch retracts the previous contribution of every match whose
    state changed and adds its new one; the deltas are logged per batch id,
    so a replayed batch replaces its own deltas and never counts twice.
    """
    base = (out_dir or run_dir(spark, "standings")).rstrip("/")
    states = KeyedLog(spark, f"{base}/match_states", ["fixture_id"])
    deltas_path = f"{base}/standing_deltas"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if states.exists():
            old = states.current(before=batch_id).join(batch.select("fixture_id"), "fixture_id", "left_semi")
            delta = _contributions(batch, 1).unionByName(_contributions(old, -1))
        else:
            delta = _contributions(batch, 1)
        summed = delta.groupBy("league_id", "season", "team_id").agg(
            *[F.sum(c).alias(c) for c in _STANDING_COLS])
        (summed.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(deltas_path))
        states.write(batch, batch_id)
        batch.unpersist()

    _run(match_states(_feed_stream(spark, data_dir, "fixture_feed")), apply, f"{base}/_checkpoint")
    d = spark.read.parquet(deltas_path)
    agg = d.groupBy("league_id", "season", "team_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _STANDING_COLS])
    return (agg.where(F.col("played") > 0)
               .select(F.col("league_id").cast("bigint"), F.col("season").cast("int"),
                       F.col("team_id").cast("bigint"), *_STANDING_COLS))


# --------------------------------------------------------------------------- dedupe and current statistics

def streaming_feed_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First delivery per (feed, match, snapshot) of the statistics and lineup
    streams, with the number of repeated deliveries."""
    base = (out_dir or run_dir(spark, "dedupe")).rstrip("/")
    results = []
    for feed, table in (("statistic", "statistic_feed"), ("lineup", "lineup_feed")):
        s = _feed_stream(spark, data_dir, table).where(valid_response())
        keyed = s.select(F.lit(feed).alias("feed"), F.col("parameters.fixture").alias("fixture"),
                         "snapshot", F.struct("request_id", "landed_at",
                                              F.size("response").alias("items")).alias("d"),
                         _order().alias("o"))
        agg = keyed.groupBy("feed", "fixture", "snapshot").agg(
            F.min_by("d", "o").alias("d"), F.count("*").alias("deliveries"))
        log = KeyedLog(spark, f"{base}/{feed}", ["feed", "fixture", "snapshot"])
        _run(agg, lambda df, bid, log=log: log.write(df, bid), f"{base}/_checkpoint_{feed}")
        results.append(log.current())
    out = results[0].unionByName(results[1])
    return out.select("feed", "fixture", "snapshot", F.col("d.request_id").alias("request_id"),
                      F.col("d.landed_at").alias("landed_at"), F.col("d.items").cast("int").alias("items"),
                      (F.col("deliveries") - 1).alias("repeats"))


def streaming_statistics_current(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Current long-format team statistics per match from the statistics stream:
    the newest valid delivery with items replaces older ones."""
    base = (out_dir or run_dir(spark, "statistics-current")).rstrip("/")
    s = (_feed_stream(spark, data_dir, "statistic_feed")
         .where(valid_response() & (F.size("response") > 0)))
    agg = (s.select(F.col("parameters.fixture").alias("fixture"),
                    F.struct("request_id", "response").alias("r"), _order().alias("o"))
            .groupBy("fixture").agg(F.max_by("r", "o").alias("r")))
    log = KeyedLog(spark, f"{base}/current", ["fixture"])
    _run(agg, lambda df, bid: log.write(df, bid), f"{base}/_checkpoint")
    cur = log.current()
    items = cur.select("fixture", F.col("r.request_id").alias("request_id"),
                       F.explode("r.response").alias("item"))
    entries = items.select("fixture", "request_id", F.col("item.team.id").alias("team_id"),
                           F.col("item.team.name").alias("team_name"),
                           F.explode("item.statistics").alias("e"))
    return (entries.where(F.col("e.type").isNotNull())
                   .select(read_long("fixture").alias("fixture_id"), "team_id", "team_name",
                           F.col("e.type").alias("stat_type"), F.col("e.value").alias("stat_value"),
                           "request_id"))


# --------------------------------------------------------------------------- feeds into the warehouse

class FeedTables:
    """The warehouse tables as landed feeds fill them, each written by its own stream.

    Every micro-batch owns one partition of its table. Detail rows are stored
    for all matches; the views keep those whose match the same snapshot lists,
    so it does not matter which of the two lands first.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.warehouse = w = warehouse.rstrip("/")
        self.fixtures = batch_table(spark, f"{w}/fixtures", FIXTURES_SCHEMA + ", landed_at TIMESTAMP, request_id BIGINT")
        self.statistics = batch_table(spark, f"{w}/statistics", STATISTICS_SCHEMA)
        self.lineups = batch_table(spark, f"{w}/lineups", LINEUPS_SCHEMA)
        self.rejects = {name: batch_table(spark, f"{w}/rejects/{name}",
                                          "feed STRING, request_id BIGINT, landed_at TIMESTAMP, status INT, reason STRING")
                        for name in ("fixture", "statistic", "lineup")}

    def current_fixtures(self) -> DataFrame:
        """Per fixture_id, its item from the greatest snapshot and, within it, the last response."""
        f = self.fixtures.read().withColumn("_o", F.struct("snapshot_id", "landed_at", "request_id"))
        columns = [c.split(" ")[0] for c in FIXTURES_SCHEMA.split(", ")] + ["snapshot_id"]
        return latest_rows(f, ["fixture_id"], "_o", [c for c in columns if c != "fixture_id"]).select(*columns)

    def listed(self, details: DataFrame, match: str) -> DataFrame:
        """Rows of ``details`` whose match is in their snapshot's match list."""
        matches = self.fixtures.read().select("snapshot_id", F.col("fixture_id").cast("string").alias("_match")).distinct()
        named = details.withColumn("_match", F.col(match).cast("string"))
        return named.join(matches, ["snapshot_id", "_match"], "left_semi").drop("_match", "batch_id")


def refresh_feeds(spark: SparkSession, data_dir: str, warehouse: str) -> FeedTables:
    """Process the responses of all three feeds that landed since the last call."""
    tables = FeedTables(spark, warehouse)
    order = ["snapshot", "request_id", "landed_at"]

    def details(rule):
        def rows(valid: DataFrame) -> DataFrame:
            items = valid.select("snapshot", F.col("parameters.fixture").alias("fixture"), F.explode("response").alias("item"))
            return rule(items, keep=["snapshot"])
        return rows

    def matches(valid: DataFrame) -> DataFrame:
        return feed_fixture_rows(valid.select(*order, F.explode("response").alias("item")), keep=order)

    jobs = (("fixture", tables.fixtures, matches), ("statistic", tables.statistics, details(feed_statistics_rows)),
            ("lineup", tables.lineups, details(feed_lineup_rows)))
    for name, table, rows in jobs:
        def write_batch(batch: DataFrame, batch_id: int, name=name, table=table, rows=rows) -> None:
            number = F.lit(batch_id).alias("batch_id")
            table.replace_partitions(rows(batch.where(valid_response())).withColumnRenamed("snapshot", "snapshot_id").select("*", number))
            refused = batch.select(F.lit(name).alias("feed"), "request_id", "landed_at", "status", reject_reason().alias("reason"),
                                   F.col("snapshot").alias("snapshot_id"), number)
            tables.rejects[name].replace_partitions(refused.where(F.col("reason").isNotNull()))

        table.ensure()
        tables.rejects[name].ensure()
        run_available(_feed_stream(spark, data_dir, f"{name}_feed"), write_batch, f"{tables.warehouse}/_checkpoints/{name}")
    return tables


def feed_refresh_incremental(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the warehouse tables up to date with newly landed responses; returns the current fixtures."""
    return refresh_feeds(spark, data_dir, warehouse or run_dir(spark, "feed-refresh")).current_fixtures()


__all__ = ["streaming_latest_scores", "streaming_standings", "streaming_feed_dedupe",
           "streaming_statistics_current", "feed_refresh_incremental"]
