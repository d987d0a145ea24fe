"""Token sequences in training order, written as shards of fixed-size records.

Documents are encoded, closed with an end mark each and laid end to end within
a task; that stream is cut into sequences of ``LENGTH`` tokens, only the task's
last one filled up with end marks. Every sequence gets a
slot of the training order: a keyed Feistel permutation of its number, applied
again while the result lies outside the range. So the order looks random, needs
no sort of random numbers, and any slot's place can be computed.

A shard holds a range of slots. Its records have one size (the tokens as
little-endian integers and a line end), so a reader finds slot s at byte
``(s % SHARD_ROWS) * record size`` of its shard and can stop and resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.bpe import tokenizer_json, vocabulary
from matchflow.llm.words import small_batches
from matchflow.sources.tables import load_table, run_dir

LENGTH = 512
SHARD_ROWS = 16_384
ROUNDS = 4
#: How hard the stored sequences are compressed; the default level, 3, leaves them larger.
ZSTD_LEVEL = 9


def feistel(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 .. size - 1 picked by ``key``, at the places ``index``."""
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    keys = [np.uint64(xxhash.xxh3_64_intdigest(f"{key}/{i}")) for i in range(ROUNDS)]
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in keys:
            h = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((h >> np.uint64(32)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def placed(ids: pa.Array, begin: np.ndarray, end: np.ndarray, n: int, length: int) -> pa.ListArray:
    """Which documents lie in each of ``n`` sequences of a stream, given where in the stream they begin and end."""
    first = np.maximum(begin, 0) // length
    spans = np.maximum(np.minimum((end - 1) // length, n - 1) - first + 1, 0)
    doc = np.repeat(np.arange(len(spans)), spans)
    sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(spans) - spans, spans)
    offset = sequence * length - begin[doc]
    parts = pa.StructArray.from_arrays([ids.take(pa.array(doc)), pa.array(np.maximum(offset, 0)), pa.array(np.maximum(-offset, 0).astype(np.int32))],
                                       ["doc_id", "first", "at"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(sequence, np.arange(n + 1)).astype(np.int32)), parts)


def sequences(documents: DataFrame, content: str, length: int = LENGTH) -> DataFrame:
    """Cut the texts into token sequences: n_tokens (without filling), tokens (binary) and ``parts``, the documents
    in the sequence: from token ``first`` of doc_id on, the document stands at place ``at``."""
    schema = f"n_tokens int, tokens binary, parts array<struct<doc_id:{documents.schema['doc_id'].dataType.simpleString()},first:bigint,at:int>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(content)
        last = len(vocab.pieces) - 1
        width = np.dtype("<u2" if last < 1 << 16 else "<u4")
        # what no sequence holds yet, and the documents there
        stream, ids, begin, end = np.zeros(0, width), None, np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows(n: int) -> pa.RecordBatch:
            filled = np.full(n * length, last, width)
            used = stream[:n * length]
            filled[:len(used)] = used
            records = pa.Array.from_buffers(pa.binary(length * width.itemsize), n, [None, pa.py_buffer(filled)])
            return pa.RecordBatch.from_pydict({
                "n_tokens": np.minimum(len(stream) - np.arange(n) * length, length).astype(np.int32),
                "tokens": records.cast(pa.binary()), "parts": placed(ids, begin, end, n, length)})

        for batch in small_batches(batches):
            found = vocab.encode(batch["text"])
            n = np.diff(found.offsets.to_numpy()).astype(np.int64) + 1  # with the end mark
            more = np.full(int(n.sum()), last, width)
            more[np.arange(len(more) - len(n)) + np.repeat(np.arange(len(n)), n - 1)] = found.flatten().to_numpy()
            ends = np.cumsum(n) + len(stream)
            ids = batch["doc_id"] if ids is None else pa.concat_arrays([ids, batch["doc_id"]])
            stream, begin, end = np.concatenate([stream, more]), np.concatenate([begin, ends - n]), np.concatenate([end, ends])
            full = len(stream) // length
            if full:
                yield rows(full)
                stream, begin, end = stream[full * length:].copy(), begin - full * length, end - full * length
                ids, begin, end = ids.filter(pa.array(end > 0)), begin[end > 0], end[end > 0]
        if len(stream):
            yield rows(1)

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def slots(stored: DataFrame, key: int) -> DataFrame:
    """Add every row's slot to ``stored``, rows read from Parquet files.

    A row's number is its place in its file after the rows of all files before,
    so no row moves for it; only one count per file is gathered.
    """
    files = {name: n for name, n in stored.groupBy(F.col("_metadata.file_path")).count().collect()}
    names = sorted(files)
    before = dict(zip(names, np.cumsum([0, *(files[n] for n in names)]).tolist()))
    size = sum(files.values())

    def place(file: pa.Array, row: pa.Array) -> pa.Array:
        coded = file.dictionary_encode()
        start = np.array([before[name] for name in coded.dictionary.to_pylist()], np.int64)
        return pa.array(feistel(start[coded.indices.to_numpy()] + row.to_numpy(), size, key))

    return stored.withColumn("slot", F.arrow_udf(place, "long")(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def shard_of(slot: Column, rows: int = SHARD_ROWS) -> Column:
    return F.floor(slot / rows).cast("int")


def write_shards(ordered: DataFrame, path: str, rows: int = SHARD_ROWS) -> None:
    """Write ``ordered`` (slot, tokens) to ``path``/shard=N, one file each, in slot order.

    A task that is repeated writes its shards anew; readers see finished files only.
    """
    shard = shard_of(F.col("slot"), rows)
    dealt = ordered.select("slot", F.col("tokens").cast("string").alias("value")).repartitionByRange(shard).withColumn("shard", shard)
    dealt.sortWithinPartitions("shard", "slot").select("shard", "value").write.partitionBy("shard").text(path)


def read_shards(spark: SparkSession, path: str, length: int = LENGTH, rows: int = SHARD_ROWS, width: str = "<u2", start: int = 0) -> DataFrame:
    """Slot and tokens (array of int) of every record under ``path`` from slot ``start`` on; earlier shards are not read."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = length * np.dtype(width).itemsize
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"].to_pylist()):
                skipped = max(0, start - shard * rows)
                raw = np.frombuffer(content, np.uint8).reshape(-1, size + 1)[skipped:, :size]
                tokens = np.ascontiguousarray(raw).view(width).astype(np.int32)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(tokens.ravel()), length).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict({"slot": np.arange(len(tokens)) + shard * rows + skipped, "tokens": flat})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where(F.col("shard") >= start // rows)
    return files.select(F.col("shard").cast("long"), "content").mapInArrow(records, "slot long, tokens array<int>")


def training_order(spark: SparkSession, data_dir: str, key: int = 2024, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Write all ``documents`` as shards in training order and return the order.

    The shards go to ``out`` (default: a new folder under the shared one). One
    row per sequence: slot, shard, byte_offset, n_tokens and the documents in it
    (see :func:`sequences`). Null and empty texts give an end mark alone.
    """
    stored, out = run_dir(spark, "sequences"), out or run_dir(spark, "shards")
    documents = load_table(spark, data_dir, "documents")
    (sequences(documents, tokenizer_json(tokenizer)).write.option("compression", "zstd")
     .option("parquet.compression.codec.zstd.level", ZSTD_LEVEL).parquet(stored))
    ordered = slots(spark.read.parquet(stored), key)
    write_shards(ordered.select("slot", "tokens"), out)
    record = F.octet_length("tokens") + 1
    return ordered.select("slot", shard_of(F.col("slot")).alias("shard"), ((F.col("slot") % SHARD_ROWS) * record).alias("byte_offset"),
                          "n_tokens", "parts")
