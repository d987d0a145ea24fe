"""Staged CSV extracts: the hand-off format between extraction and loading.

Writer and reader agree on one dialect: header row, ',' separator, '"'
quotes with embedded quotes doubled, no trimming of outer spaces, multi-line
cells allowed, and an empty cell read back as NULL. Nested cells are written
as JSON text, so a write followed by a read returns every cell unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_staged_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a CSV folder, replacing the previous extract at ``path``.

    With ``partition_by`` only the partitions that ``df`` holds are replaced.
    """
    cols = [F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}).alias(f.name)
            if isinstance(f.dataType, (StructType, ArrayType, MapType)) else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    writer = df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_partitioned_csv(spark: SparkSession, path: str, columns: str | None = None) -> DataFrame:
    """Read a CSV folder written with ``partition_by``; every column is text, those of the partitions too.

    ``columns`` (DDL) names the columns of the files, which may then be none at all.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false")
    df = (reader.schema(columns) if columns else reader).csv(path)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_staged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged CSV folder recursively; every column is text."""
    return (spark.read.options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("recursiveFileLookup", "true")
            .option("inferSchema", "false")
            .csv(path))
