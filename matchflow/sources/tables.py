"""Locating input tables and the cluster's shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Names of the input tables a data folder holds, one Parquet dataset each.
FEED_TABLES = ("fixture_feed", "statistic_feed", "lineup_feed")
STAGED_TABLES = ("staged_fixtures", "staged_statistics", "staged_lineups")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet dataset) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints and default warehouse there, never on a
    machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/matchflow/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make Dataset.checkpoint() use the shared folder."""
    spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/matchflow/rdd-checkpoints")
