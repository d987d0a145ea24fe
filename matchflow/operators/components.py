"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.sources.tables import run_dir


def _saved(edges: DataFrame) -> DataFrame:
    """Write ``edges`` to the shared folder and read them back, which ends their lineage."""
    path = run_dir(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _to_least(edges: DataFrame) -> DataFrame:
    """Tie every node and its neighbours (``u``, ``v``) to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that an edge names: columns node and component, its least node.

    ``edges`` has two columns of one type; direction, repeats and loops do not
    matter. Stars are drawn around ever smaller nodes, in turn towards larger
    neighbours and towards smaller ones, until no edge changes. That takes about
    as many steps as the logarithm of the largest component.
    """
    first, second = edges.columns
    named = _saved(edges.select(F.col(first).alias("u"), F.col(second).alias("v")))
    now = _saved(named.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        tied = _to_least(large)
        small = tied.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            tied.select("u", F.col("low").alias("v"))).where("u <> v").distinct()
        now = _saved(small)
        reached = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if reached == state:
            break
        state = reached
    nodes = named.select(F.explode(F.array("u", "v")).alias("node")).where("node is not null").distinct()
    found = now.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
