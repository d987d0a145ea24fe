"""Exact top-k inner-product search that skips blocks which cannot matter.

Vectors are dealt into shards and, inside a shard, into blocks of documents
with neighbouring ids. A block keeps every component's largest and smallest
value, so that a query's sum of best products bounds all its scores there. Each
query visits a shard's blocks from the highest bound down and stops where the
bound falls below the k-th score found so far. What the shards find is merged by
query. Queries and shards meet in bounded groups; no task holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.sources.tables import load_table

BLOCK = 128
SHARD_ROWS = 8_192
QUERY_ROWS = 2_048
K = 5
QUERY_EVERY = 50
#: Score of a place that nothing fills; its negative is a number, too.
LOWEST = np.iinfo(np.int64).min + 1


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, short ones filled up with 0."""
    vectors = column.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    row = np.repeat(np.arange(len(vectors)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten().to_numpy()
    return out


def search_shard(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` ids and scores of each query among ``vectors``, which stand in id order.

    Places that a small shard cannot fill have the lowest possible score. Ties go to the smaller id.
    """
    limit = max(int(np.abs(queries).max(initial=0)), 1) * max(int(np.abs(vectors).max(initial=0)), 1) * max(queries.shape[1], 1)
    kind = np.float64 if limit < 1 << 53 else np.int64  # doubles are exact up to there and much faster
    wanted, rows = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(rows), block)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best, found = np.full((len(queries), k), LOWEST), np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        at = order[active, step]
        still = bounds[active, at] >= best[active, -1]  # an equal score may still win by its id
        active, at = active[still], at[still]
        if not len(active):
            break
        for b in np.unique(at):
            who = active[at == b]
            span = slice(starts[b], starts[b] + block)
            scores = (wanted[who] @ rows[span].T).astype(np.int64)
            scores = np.concatenate([best[who], scores], axis=1)
            names = np.concatenate([found[who], np.broadcast_to(ids[span], (len(who), len(ids[span])))], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[who], found[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return found, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` best of ``vectors`` (vec_id, vector of long) for each of ``queries`` (the same columns).

    Returns query_id, rank, vec_id and score. A query's own row does not count,
    ties go to the smaller vec_id, and a query that is there twice is answered
    twice. Rows without an id take no part.
    """
    vectors, queries = (d.where("vec_id is not null").select("vec_id", "vector") for d in (vectors, queries))
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    asked = queries.groupBy("vec_id", "vector").agg(F.count("*").alias("times"))
    shards, batches = n // SHARD_ROWS + 1, asked.count() // QUERY_ROWS + 1
    key = F.xxhash64("vec_id", "vector")
    stored = vectors.select("vec_id", "vector", F.pmod(key, F.lit(shards)).alias("shard"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))).alias("batch"))
    sent = asked.select("vec_id", "vector", "times", F.pmod(key, F.lit(batches)).alias("batch"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))

    def search(wanted: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        own = wanted["vec_id"].to_numpy()
        asked_vectors = matrix(wanted["vector"], width)
        if len(rows) and len(wanted):
            ids, scores = search_shard(asked_vectors, rows["vec_id"].to_numpy(), matrix(rows["vector"], width), k + 1)
        else:
            ids = scores = np.zeros((len(wanted), 0), np.int64)
        real = scores > LOWEST
        each = real.sum(axis=1)
        return pa.table({
            "query_id": np.repeat(own, each), "query_key": np.repeat((asked_vectors * asked_vectors).sum(axis=1), each),
            "query": wanted["vector"].take(pa.array(np.repeat(np.arange(len(own)), each))),
            "times": np.repeat(wanted["times"].to_numpy(), each), "vec_id": ids[real], "score": scores[real]})

    found = (sent.groupBy("shard", "batch").cogroup(stored.groupBy("shard", "batch"))
             .applyInArrow(search, "query_id long, query_key long, query array<long>, times long, vec_id long, score long"))
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    first = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    # the query's own row, where it is among them, is one row with the query's id and its product with itself
    is_own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("query_key"))
    own_place = F.min(F.when(is_own, F.col("place"))).over(Window.partitionBy("query_id", "query"))
    ranked = (first.withColumn("own", own_place).where(F.col("own").isNull() | (F.col("place") != F.col("own")))
              .withColumn("rank", F.col("place") - F.when(F.col("own") < F.col("place"), 1).otherwise(0)).where(F.col("rank") <= k))
    return (ranked.withColumn("again", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and floor(256 * x) of every component; vectors with a null or non-finite one are left out."""
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every fiftieth vector, by integer inner product."""
    vectors = whole_vectors(load_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
