"""Least squares with a penalty on the squared coefficients, for sparse data of any size.

The conjugate gradient method needs only products of the data matrix with vectors. Matrix and vectors are tables,
so the number of coefficients is not bounded by one machine's memory. The matrix is stored in blocks of rows that
have many columns in common: a step moves one value for each column of a block, not one for each entry. Every step
is written to the shared folder, which keeps plans short and lets a lost executor redo one step only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.sources.tables import run_dir

#: Rows of the data matrix in one block, about; a block is worked on in one piece.
BLOCK_ROWS = 2000


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _blocks(entries: DataFrame, targets: DataFrame, mean: float) -> DataFrame:
    """The data matrix, one row for each block: its keys with their sums, and its entries by the places of row and key."""
    part = F.xxhash64("part") if "part" in targets.columns else F.lit(0).cast("long")
    placed = targets.select("row", (F.col("target") - mean).cast("double").alias("error"), part.alias("part"))
    pieces = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("pieces"))
    block = F.xxhash64("part", F.pmod(F.xxhash64("row"), "pieces")).alias("block")
    listed = entries.where("key IS NOT NULL").join(placed.join(pieces, "part").select("row", "error", block), "row")

    def packed(block: pa.Table) -> pa.Table:
        row, key = (block[c].combine_chunks().dictionary_encode() for c in ("row", "key"))
        row, place, value, error = (x.to_numpy(zero_copy_only=False) for x in (
            row.indices, key.indices, block["value"].combine_chunks(), block["error"].combine_chunks()))
        order = np.argsort(row, kind="stable")
        sums = {name: np.bincount(place, x) for name, x in (("r", value * error), ("c", value), ("d", value * value))}
        arrays = {"keys": key.dictionary, **sums, "rows": row[order], "places": place[order], "values": value[order]}
        lists = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for name, x in arrays.items()}
        return pa.table({"block": block["block"].slice(0, 1), **lists})

    doubles = ", ".join(f"{c} array<double>" for c in ("r", "c", "d"))
    return listed.select("block", "row", "key", "value", "error").groupBy("block").applyInArrow(packed, (
        f"block long, keys array<{entries.schema['key'].dataType.simpleString()}>, {doubles}, "
        "rows array<int>, places array<int>, values array<double>"))


def _product(blocks: DataFrame, vector: DataFrame) -> DataFrame:
    """X'X times the column ``p`` of ``vector``, as (key, g)."""
    wanted = blocks.select("block", F.posexplode("keys").alias("place", "key")).join(vector.select("key", "p"), "key")

    def multiplied(block: pa.Table, values: pa.Table) -> pa.Table:
        keys, rows, places, entries = (block[c].combine_chunks().flatten() for c in ("keys", "rows", "places", "values"))
        rows, places, entries = (x.to_numpy(zero_copy_only=False) for x in (rows, places, entries))
        p = np.zeros(len(keys))
        p[values["place"].to_numpy()] = values["p"].to_numpy()
        u = np.bincount(rows, entries * p[places])
        return pa.table({"key": keys, "g": np.bincount(places, entries * u[rows])})

    parts = (blocks.select("block", "keys", "rows", "places", "values").groupBy("block")
             .cogroup(wanted.select(F.col("block").alias("of"), "place", "p").groupBy("of"))
             .applyInArrow(multiplied, f"key {vector.schema['key'].dataType.simpleString()}, g double"))
    return parts.groupBy("key").agg(F.sum("g").alias("g"))


def solve_ridge(spark: SparkSession, entries: DataFrame, targets: DataFrame, penalty: float, accuracy: float) -> tuple[DataFrame, float]:
    """Coefficients that minimise the squared errors plus ``penalty`` times the squared coefficients.

    ``entries`` (row, key, value) lists the data matrix's entries other than zero, of which each row has few;
    ``targets`` (row, target) has one row for each of its rows. With a third column, ``part``, the rows of a part
    are kept together, which saves much work where they have keys in common. Returns (key, coefficient), each
    within ``accuracy`` of its exact value, and the intercept, which has no penalty.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    folder = run_dir(spark, "ridge")
    entries = entries.select("row", "key", F.col("value").cast("double").alias("value"))
    n, mean = targets.agg(F.count("*"), F.avg("target")).first()
    if not n:
        return entries.select("key", F.col("value").alias("coefficient")).limit(0), 0.0
    blocks = _stored(_blocks(entries, targets, mean), f"{folder}/blocks")
    # x: coefficients, r: what the equations still lack, p: direction; c: sums of the columns, which centre them;
    # d: the equations' diagonal, by which directions are scaled so that frequent keys do not slow down the others
    sums = blocks.select(F.inline(F.arrays_zip(F.col("keys").alias("key"), "r", "c", "d"))).groupBy("key").agg(*(F.sum(s).alias(s) for s in "rcd"))
    d = F.col("d") - F.col("c") * F.col("c") / n + penalty
    state = sums.select("key", "c", d.alias("d"), F.lit(0.0).alias("x"), "r", (F.col("r") / d).alias("p"))
    state, step = _stored(state, f"{folder}/step-0"), 0
    while True:
        left, scaled, shift, centre = state.agg(
            F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("r") / F.col("d")),
            F.sum(F.col("c") * F.col("p")) / n, F.sum(F.col("c") * F.col("x")) / n).first()
        # the penalty bounds the smallest eigenvalue, and with it the distance to the solution
        if not left or left ** 0.5 <= penalty * accuracy:
            return state.select("key", F.col("x").alias("coefficient")), mean - (centre or 0.0)
        q = F.col("g") - F.lit(shift) * F.col("c") + F.lit(penalty) * F.col("p")
        step += 1
        tried = _stored(state.join(_product(blocks, state), "key").select("key", "c", "d", "x", "r", "p", q.alias("q")), f"{folder}/step-{step}")
        pq, rq, qq = tried.agg(F.sum(F.col("p") * F.col("q")), *(F.sum(F.col(a) * F.col("q") / F.col("d")) for a in "rq")).first()
        size = scaled / pq
        turn = max(0.0, scaled - 2 * size * rq + size * size * qq) / scaled
        r = F.col("r") - F.lit(size) * F.col("q")
        state = tried.select("key", "c", "d", (F.col("x") + F.lit(size) * F.col("p")).alias("x"), r.alias("r"),
                             (r / F.col("d") + F.lit(turn) * F.col("p")).alias("p"))
