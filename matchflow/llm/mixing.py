"""Mix sources to target weights by repeating and leaving out documents.

Every source gets a share of the mix by its weight, at most ``MOST`` times its
own size. A document of a source is wanted target / size times: the whole part
is taken for sure, the fraction is rounded by the pivotal method. That method
pairs two documents and randomly moves mass between their fractions until one
is 0 or 1, so the sum never changes; pairing documents of like size keeps the
words near the target too.

Sources are cut into bounded chunks. Each chunk settles all its documents but
one, and these leftovers are combined group by group in a tree until one per
source is left, which is rounded on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.llm.words import word_counts
from matchflow.sources.tables import load_table, run_dir

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST = 2.0
#: Documents of a source that one task rounds together, about.
CHUNK = 4_000
#: Leftovers that one step of the tree combines.
FAN_IN = 64


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.arrow_udf(lambda texts: pa.array(word_counts(texts), pa.int64()), "long")(text)


def row_key(documents: DataFrame) -> Column:
    """One key for each distinct (doc_id, source, text); equal rows share it."""
    columns = ["doc_id", "source", "text"]
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, most: float = MOST) -> DataFrame:
    """Targets of the sources of ``sizes`` (source, size): source, source_size, n, target.

    Sources in code point order (null last) take ``weights`` in turn and split
    ``share`` of all words by them. No target passes ``most`` times its source's
    size; what is cut off goes to the others by weight. That ends where every
    target is the least of its limit and one common level times its weight, so
    the level is computed directly from the running sums over the sources in
    order of limit per weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = by_source.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    limit = most * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left_words = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left_words / left_weight)
    # levels rise up to the first source that its limit does not cut; without one, all are at their limits
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    target = F.least(limit, F.coalesce(open_level * F.col("weight"), limit))
    return levels.select("source", "source_size", "n", target.cast("double").alias("target"))


def pivot(fractions: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round ``fractions`` in order by the pivotal method; one entry at most stays between 0 and 1."""
    out, draws = fractions.astype(np.float64).copy(), rng.random(len(fractions))
    held = -1
    for i, p in enumerate(out):
        if not 1e-9 < p < 1 - 1e-9:
            out[i] = round(p)
            continue
        if held < 0:
            held = i
            continue
        q, total = out[held], out[held] + p
        if total <= 1:
            keep = held if draws[i] * total < q else i
            out[held] = out[i] = 0.0
            out[keep] = total
        else:
            keep = held if draws[i] * (2 - total) < 1 - q else i
            out[held] = out[i] = 1.0
            out[keep] = total - 1
        held = keep
        if not 1e-9 < out[held] < 1 - 1e-9:
            out[held], held = round(out[held]), -1
    return out


def settle(rows: DataFrame, seed: int) -> DataFrame:
    """Round the fractions of each ``node`` (a bounded group), large documents first."""

    def rounded(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("key", "ascending")])
        node = table["node"][0].as_py()
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(f"{seed}/{node}"))
        at = table.column_names.index("fraction")
        return table.set_column(at, "fraction", pa.array(pivot(table["fraction"].to_numpy(), rng)))

    return rows.groupBy("node").applyInArrow(rounded, rows.schema)


def copies(units: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """How often the mix takes each of ``units`` (key, source, size): key and copies (long).

    Equal input gives equal copies on every run, however it is partitioned.
    """
    spark = units.sparkSession
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chunks = F.ceil(F.col("n") / CHUNK)
    joined = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    leaves = settle(joined.select(
        "key", "size", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("fraction"),
        F.sha2(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), 256).alias("origin"),
        F.pmod("key", chunks).alias("chunk")).withColumn("node", F.concat_ws("/", "origin", "chunk")), seed)
    path = run_dir(spark, "mixing")
    leaves.write.parquet(path)
    leaves = spark.read.parquet(path)
    open_one = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    settled, left = leaves.where(~open_one), leaves.where(open_one)
    most_chunks = (leaves.agg(F.max("chunk")).first()[0] or 0) + 1
    while most_chunks > 1:
        most_chunks = -(-most_chunks // FAN_IN)
        seed += 1
        left = left.withColumn("chunk", F.floor(F.col("chunk") / FAN_IN)).withColumn("node", F.concat_ws("/", "origin", "chunk"))
        step = run_dir(spark, "mixing")
        settle(left, seed).write.parquet(step)
        left = spark.read.parquet(step)
        settled, left = settled.unionByName(left.where(~open_one)), left.where(open_one)
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    last = left.withColumn("fraction", (chance < F.col("fraction")).cast("double"))
    return settled.unionByName(last).select("key", (F.col("whole") + F.col("fraction")).cast("long").alias("copies"))


def units_of(documents: DataFrame) -> DataFrame:
    """The narrow rows that are mixed: key, doc_id, source and size, one per document."""
    return documents.select(row_key(documents).alias("key"), "doc_id", F.col("source").cast("string").alias("source"),
                            word_count(F.col("text")).alias("size"))


def mixed_sizes(units: DataFrame) -> DataFrame:
    """Add source_size, target and copies to ``units``; equal rows are taken equally often."""
    targets = source_targets(units)
    distinct = units.groupBy("key", "source").agg(F.sum("size").alias("size"))
    taken = copies(distinct, targets)
    return (units.join(taken, "key")
            .join(targets.withColumnRenamed("source", "of").drop("n"), F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix by the standard weights takes of each of the ``documents``.

    Returns doc_id, size, source_size, target and taken (words, repeats
    counted), one row per row. Texts without words have size 0 and add nothing.
    """
    path = run_dir(spark, "mixing")
    units_of(load_table(spark, data_dir, "documents")).write.parquet(path)
    return mixed_sizes(spark.read.parquet(path)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: ``docs`` in the mix's proportions; a document taken twice is there twice."""
    path = run_dir(spark, "mixing")
    units_of(docs).write.parquet(path)
    taken = mixed_sizes(spark.read.parquet(path)).where("copies > 0").select("key", "copies").distinct()
    rows = docs.select(row_key(docs).alias("key"), F.struct("*").alias("row")).join(taken, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
