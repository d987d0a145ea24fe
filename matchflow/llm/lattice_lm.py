"""Language-model scores that sum over all segmentations of a text into subwords.

The pieces come from an existing vocabulary; their probabilities are learnt
from the training texts. The sum over every way to cut a word into pieces comes
from a forward recursion in log space. It shares out the probability that is
taken off the words seen in training (``DISCOUNT`` of each one's count), so that
a seen word gains from its own count and an unseen one from its pieces. A
document's probability is the product over its words and one end.

A word's probability and its count are the same wherever it stands, so they are
worked out once per distinct word. Texts are dealt into parts of bounded size;
each part sends its distinct words only, gets their values back, and adds them
up by document. No task ever holds the vocabulary of the whole corpus.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.words import sum_by_text, word_table
from matchflow.sources.tables import load_table, run_dir

PIECES_FILE = "piece_bpe_32k.model"
#: Bytes of text in a part, about.
PART_BYTES = 16 << 20
#: Added to every count, so that unseen tokens and pieces keep some probability.
ADDED = 0.1
FOLDS = 10
#: Taken off each seen token's count and shared out by the lattice.
DISCOUNT = 0.75


def pieces_model(path: str | None = None) -> bytes:
    """The piece vocabulary's file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as f:
        return f.read()


class Lattice:
    """Log probabilities of pieces, and of words as sums over their segmentations."""

    def __init__(self, log_probability: dict[str, float]):
        self.pieces = log_probability
        #: Beginnings of pieces: where a text has none of them, no longer piece fits either.
        self.begun = {piece[:n] for piece in log_probability for n in range(1, len(piece))}

    def character(self, c: str) -> float:
        """A character that is no piece is spelt by its bytes."""
        return sum(self.pieces[f"<0x{b:02X}>"] for b in c.encode())

    def word(self, word: str) -> float:
        text, get, begun = "▁" + word, self.pieces.get, self.begun
        size = len(text)
        forward = [0.0] + [-math.inf] * size
        for i in range(size):
            here = forward[i]
            if here == -math.inf:
                continue
            for j in range(i + 1, size + 1):
                part = text[i:j]
                p = get(part)
                if p is None and j == i + 1:
                    p = self.character(part)
                if p is None:
                    if part in begun:
                        continue
                    break
                p += here
                old = forward[j]
                if old == -math.inf:
                    forward[j] = p
                else:
                    high, low = (old, p) if old > p else (p, old)
                    forward[j] = high + math.log1p(math.exp(low - high))
        return forward[size]


def part_words(table: pa.Table) -> pa.Table:
    """Distinct words of one part with their occurrences in training texts."""
    words = word_table(table["text"], lower=True)
    learnt = np.repeat(~table["held_out"].to_numpy(), words.counts)
    n = np.bincount(words.codes[learnt], minlength=len(words.words)).astype(np.int64)
    part = table["part"][0].as_py() if len(table) else 0
    return pa.table({"part": pa.array(np.full(len(n), part, np.int64)), "word": words.words, "n": n})


def piece_probabilities(words: DataFrame, model: bytes, ends: int) -> tuple[dict[str, float], float]:
    """Natural log probabilities of the vocabulary's pieces and of the end, from ``words`` (word, c)."""
    schema = "piece int, n long"

    def counted(batches):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(processor.get_piece_size())
        for batch in batches:
            ids = processor.encode(batch["word"].to_pylist(), num_threads=1)
            flat = np.fromiter((i for word in ids for i in word), np.int64)
            times = np.repeat(batch["c"].to_numpy(), np.fromiter(map(len, ids), np.int64, len(ids)))
            total += np.bincount(flat, times, len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(used, pa.int32()), "n": pa.array(total[used].astype(np.int64))})

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    counts = np.full(processor.get_piece_size(), ADDED)
    for piece, n in words.where("c > 0").mapInArrow(counted, schema).groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] += n  # one row per piece of the vocabulary at most
    usable = [i for i in range(len(counts)) if not (processor.is_control(i) or processor.is_unknown(i))]
    whole = math.log(counts[usable].sum() + ends + ADDED)
    return {processor.id_to_piece(i): math.log(counts[i]) - whole for i in usable}, math.log(ends + ADDED) - whole


def score_documents(documents: DataFrame, held_out, model: bytes, part_bytes: int = PART_BYTES) -> DataFrame:
    """Score every text of ``documents`` (doc_id, text) with what the rows outside ``held_out`` teach.

    Texts are lower-cased (A-Z), null is empty. Adds held_out, n_tokens (words
    and one end), n_known, train_tokens, base_score (single tokens with added
    counts) and score (all segmentations), both as log10 probabilities.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    dealt = documents.select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"))
    found_path, words_path = run_dir(spark, "lattice"), run_dir(spark, "lattice")
    dealt.groupBy("part").applyInArrow(part_words, "part long, word string, n long").write.parquet(found_path)
    found = spark.read.parquet(found_path)
    found.groupBy("word").agg(F.sum("n").alias("c")).write.parquet(words_path)
    words = spark.read.parquet(words_path)
    known, tokens = words.agg(F.count(F.when(F.col("c") > 0, 1)), F.coalesce(F.sum("c"), F.lit(0))).first()
    ends = dealt.where(~F.col("held_out")).count()
    tokens, known = tokens + ends, known + (ends > 0)
    pieces, end = piece_probabilities(words, model, ends)
    floor = math.log10(tokens + ADDED * (known + 1))

    def marginal(column: pa.Array) -> pa.Array:
        lattice = Lattice(pieces)
        return pa.array([lattice.word(w) for w in column.to_pylist()], pa.float64())

    def token_value(c, spelt):
        """Natural log probability of tokens with counts ``c`` whose pieces sum to ``spelt``."""
        with np.errstate(divide="ignore"):
            own = np.log(np.maximum(np.asarray(c, np.float64) - DISCOUNT, 0) / max(tokens, 1))
        return np.logaddexp(own, spelt + (math.log(DISCOUNT * known / tokens) if known else 0.0))

    valued = words.withColumn("value", F.arrow_udf(marginal, "double")("word"))
    looked_up = found.select("part", "word").join(valued, "word")

    def added(texts: pa.Table, values: pa.Table) -> pa.Table:
        table = word_table(texts["text"], lower=True)
        at = pc.index_in(table.words, values["word"].combine_chunks()).to_numpy(zero_copy_only=False).astype(np.int64)
        c = values["c"].to_numpy()[at]
        value = token_value(c, values["value"].to_numpy()[at])
        single = np.log10(c + ADDED)
        n = table.counts + 1
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": n,
            "n_known": sum_by_text((c > 0)[table.codes], table.starts).astype(np.int64) + (ends > 0),
            "train_tokens": np.full(len(n), tokens),
            "base_score": sum_by_text(single[table.codes], table.starts) + math.log10(ends + ADDED) - n * floor,
            "score": (sum_by_text(value[table.codes], table.starts) + token_value(ends, end)) / math.log(10)})

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
              "train_tokens long, base_score double, score double")
    return dealt.groupBy("part").cogroup(looked_up.groupBy("part")).applyInArrow(added, schema)


def scored_documents(spark: SparkSession, data_dir: str, pieces: str | None = None) -> DataFrame:
    """Log10 probabilities of all whole ``documents``; a tenth of them, by crc32 of doc_id, teaches nothing.

    One row per row. A null doc_id counts as a training row.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    return score_documents(load_table(spark, data_dir, "documents").select("doc_id", "text"), held_out, pieces_model(pieces))
