"""Archive of match details without repetition.

Every weekly snapshot brings the statistics and lineups of all matches again, mostly unchanged. The archive keeps
each state of a match's details once, with the snapshots that brought it, so that any snapshot can be rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.operators.relational import valid_response
from matchflow.sources.tables import load_table, run_dir

#: Name of each feed in the archive and its table.
DETAIL_FEEDS = {"statistic": "statistic_feed", "lineup": "lineup_feed"}


def content_key(items: Column) -> Column:
    """A digest that is equal for lists with the same items equally often, in any order.

    Within an item all values count, nulls and the order of inner lists included.
    """
    texts = F.transform(items, lambda i: F.coalesce(F.to_json(i, {"ignoreNullFields": "false"}), F.lit("null")))
    return F.sha2(F.to_json(F.array_sort(texts)), 256)


def counted_responses(feed: DataFrame) -> DataFrame:
    """fixture, snapshot, request_id, items and content key of the response that counts for each match and snapshot:
    of the valid ones, the last to land."""
    rows = (feed.where(valid_response() & F.col("parameters.fixture").isNotNull())
            .select(F.col("parameters.fixture").alias("fixture"), "snapshot", "landed_at", "request_id",
                    F.size("response").alias("items"), content_key(F.col("response")).alias("content")))
    last = F.max_by(F.struct("request_id", "items", "content"), F.struct("landed_at", "request_id"))
    return rows.groupBy("fixture", "snapshot").agg(last.alias("last")).select("fixture", "snapshot", "last.*")


def versions(feed: DataFrame) -> DataFrame:
    """One row per run of neighbouring snapshots in which a match's details stay the same.

    Returns fixture, first_snapshot, last_snapshot, snapshots (how many), held (which), items and the request_id of
    the run's first response.
    """
    by_match = Window.partitionBy("fixture").orderBy("snapshot")
    changed = F.when(F.col("content") == F.lag("content").over(by_match), 0).otherwise(1)
    runs = counted_responses(feed).withColumn("changed", changed).withColumn("run", F.sum("changed").over(by_match))
    return (runs.groupBy("fixture", "run")
            .agg(F.min("snapshot").alias("first_snapshot"), F.max("snapshot").alias("last_snapshot"), F.count("*").alias("snapshots"),
                 F.array_sort(F.collect_list("snapshot")).alias("held"), F.first("items").alias("items"),
                 F.min_by("request_id", "snapshot").alias("request_id"))
            .drop("run"))


def archive_details(feed: DataFrame, path: str) -> DataFrame:
    """Write every version of ``feed`` with its full content to ``path`` and return the stored archive."""
    content = feed.where(valid_response()).select("request_id", "response")
    versions(feed).join(content, "request_id").write.parquet(path)
    return feed.sparkSession.read.parquet(path)


def rebuilt_snapshot(archive: DataFrame, snapshot: str) -> DataFrame:
    """The details (fixture, response) that counted in ``snapshot``; the items of a response may be in another order."""
    return (archive.where((F.col("first_snapshot") <= snapshot) & (F.col("last_snapshot") >= snapshot) & F.array_contains("held", snapshot))
            .select("fixture", "response"))


def detail_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the statistics and lineups of ``data_dir`` and list all versions."""
    out = archive_dir or run_dir(spark, "archive")
    stored = [archive_details(load_table(spark, data_dir, table), f"{out}/{feed}")
              .select(F.lit(feed).alias("feed"), "fixture", "first_snapshot", "last_snapshot", "snapshots", "items", "request_id")
              for feed, table in DETAIL_FEEDS.items()]
    return stored[0].unionByName(stored[1])
