"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.llm import bpe, disclosure, mixing, ngram_join, quality
from matchflow.sources.tables import load_table, run_dir

STAGES = [
    ("quality rules", quality.keep_good),
    ("near duplicates", ngram_join.keep_one),
    ("personal data", disclosure.mask_personal_data),
    ("source mix", mixing.mix),
    ("token ids", bpe.encode_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder before the next stage reads it."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = run_dir(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
