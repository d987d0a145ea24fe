"""Generic relational operators: projection by dotted names, latest-row selection,
response validation, SQL over aliases, key lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Range of key values that one task numbers.
KEY_BLOCK = 100_000


def quote(name: str) -> str:
    """Back-quote a column name so dots are part of the name, not field access."""
    return "`" + name.replace("`", "``") + "`"


def select_as(df: DataFrame, mapping: dict[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Keep and rename columns whose names may contain literal dots: {source: alias}."""
    items = mapping.items() if isinstance(mapping, dict) else mapping
    return df.select(*[F.col(quote(src)).alias(dst) for src, dst in items])


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename some columns and keep the rest, in place."""
    return df.withColumnsRenamed(renames)


def resolve_key(df: DataFrame, candidates: Sequence[str]) -> str:
    """The first candidate key column present in ``df`` (decided by schema, not per row)."""
    for c in candidates:
        if c in df.columns:
            return c
    raise ValueError(f"none of the key columns {list(candidates)} is present")


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(quote(column)).isNotNull())


def latest_rows(df: DataFrame, keys: Sequence[str | Column], order: Column | str,
                columns: Iterable[str]) -> DataFrame:
    """One row per key: the values of ``columns`` from the row with the greatest ``order``.

    Implemented as a ``max_by`` aggregate, so Spark combines map-side before
    the shuffle instead of sorting every row of a window partition. Ties on
    ``order`` pick an arbitrary row; callers use it where tied rows are copies.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    cols = list(columns)
    order_col = F.col(order) if isinstance(order, str) else order
    packed = F.struct(*[F.col(quote(c)).alias(c) for c in cols])
    present = F.lit(True)
    for k in key_cols:
        present = present & k.isNotNull()
    out = (df.where(present)
             .groupBy(*key_cols)
             .agg(F.max_by(packed, order_col).alias("_latest")))
    return out.select(*[c for c in out.columns if c != "_latest"], "_latest.*")


def valid_response(status: str = "status", parameters: str = "parameters",
                   response: str = "response") -> Column:
    """A landed response is valid when its status is 200 (NULL counts as 200) and
    both parameters and response are present. An empty list is valid."""
    return ((F.coalesce(F.col(status), F.lit(200)) == 200)
            & F.col(parameters).isNotNull() & F.col(response).isNotNull())


def reject_reason(status: str = "status", parameters: str = "parameters",
                  response: str = "response") -> Column:
    """Why a landed response is rejected, first reason that applies; NULL if valid."""
    return (F.when(F.coalesce(F.col(status), F.lit(200)) != 200, F.lit("status"))
             .when(F.col(parameters).isNull(), F.lit("no_parameters"))
             .when(F.col(response).isNull(), F.lit("no_response")))


def sql_transform(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run caller SQL over DataFrames bound to aliases: ``{alias}`` placeholders
    in ``query`` refer to the keyword arguments."""
    return spark.sql(query, **frames)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(quote(key)).alias(key)).where(F.col(key).isNotNull()).distinct()


def ordered_keys(keys: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Distinct whole-number keys numbered 1, 2, ... in ascending order.

    Keys are ranked within blocks of their range, and each block starts after
    the number of keys in all earlier ones, so that no task orders all keys.
    """
    blocks = keys.select(key, F.floor(F.col(key) / KEY_BLOCK).alias("_block"))
    before = F.coalesce(F.sum("count").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.groupBy("_block").count().select("_block", before.alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_block").orderBy(key))
    return (blocks.withColumn("_rank", rank).join(starts, "_block")
            .select(key, (F.col("_before") + F.col("_rank")).alias(position)))


def details_for_keys(details: DataFrame, keys: DataFrame, detail_key: Column,
                     key: str) -> DataFrame:
    """Detail rows whose key is in ``keys`` (left semi join; both keys as text)."""
    k = keys.select(F.col(key).cast("string").alias("_k")).distinct()
    return (details.join(k, detail_key.cast("string") == F.col("_k"), "left_semi"))
