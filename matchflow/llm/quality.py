"""Quality rules: fixed limits plus a text classifier learnt from labelled documents.

The classifier is a logistic regression over hashed word 1- and 2-grams and
hashed character 3- and 4-grams, each counted per word of the text, so that
length alone does not move a score. Its output is calibrated on rows that the
weights did not see. Scoring works on Arrow batches; a document is kept when it
breaks no fixed limit and its probability of good quality reaches ``KEEP_AT``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.words import WordTable, as_array, cuts, hash_words, in_small_parts, mix, sum_by_text, word_table
from matchflow.sources.tables import load_table

#: Labelled documents that the classifier is fitted to, at most: those with the smallest id hashes.
TRAIN_ROWS = 6_000
BITS = 18
KEEP_AT = 0.5
#: Bytes of text whose n-grams are made at once; they take many times as much memory.
PART_BYTES = 2 << 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BASE_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


# ---- fixed limits

def repeated_words(table: WordTable) -> np.ndarray:
    """Words of each text that lie in a 3-word window which the text holds twice or more."""
    out = np.zeros(len(table.starts) - 1, dtype=np.int64)
    for i, (a, b) in enumerate(zip(table.starts[:-1], table.starts[1:])):
        if b - a < 4:  # a single window at most, or two that differ unless all words agree
            out[i] = b - a if b - a == 4 and len(set(table.codes[a:b].tolist())) == 1 else 0
            continue
        _, local = np.unique(table.codes[a:b], return_inverse=True)
        k = int(local.max()) + 1
        _, pairs = np.unique(local[:-1] * k + local[1:], return_inverse=True)
        _, window, n = np.unique(pairs[:-1] * k + local[2:], return_inverse=True, return_counts=True)
        twice = n[window] > 1
        covered = np.zeros(b - a, dtype=bool)
        for shift in range(3):
            covered[shift:len(twice) + shift] |= twice
        out[i] = covered.sum()
    return out


def duplicate_lines(text: str | None) -> int:
    r"""Lines (split at \n) that hold a word and equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def base_counts(texts: pa.Array, table: WordTable) -> dict[str, np.ndarray]:
    """The counts that the fixed limits read, for each text."""
    texts = pc.fill_null(texts, "")
    length = pc.utf8_length(table.words).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = sum(pc.count_substring(texts, s).to_numpy(zero_copy_only=False).astype(np.int64) for s in SYMBOLS)
    return {
        "n_words": table.counts,
        "word_chars": sum_by_text(length[table.codes], table.starts).astype(np.int64),
        "n_symbols": symbols,
        "n_dup_lines": np.array([duplicate_lines(t) for t in texts.to_pylist()], dtype=np.int64),
        "n_repeat_words": repeated_words(table),
    }


# ---- classifier

def character_grams(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 3- and 4-grams of every word with its borders: (word position, slot)."""
    points = np.frombuffer((" " + " ".join(words.to_pylist()) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    border = points == 32
    word = np.cumsum(border) - 1
    owners, slots = [], []
    for n in (3, 4):
        size = len(points) - n + 1
        if size <= 0:
            continue
        inside = ~np.logical_or.reduce([border[j:j + size] for j in range(1, n - 1)])
        h = np.full(int(inside.sum()), n, dtype=np.uint64)
        for j in range(n):
            h = h * np.uint64(0x100000001B3) + points[j:j + size][inside]
        owners.append(word[1:size + 1][inside])  # a gram starts at its word's left border or in the word
        slots.append(mix(h) >> np.uint64(64 - BITS))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner, slot = np.concatenate(owners), np.concatenate(slots).astype(np.int64)
    real = owner < len(words)
    return owner[real], slot[real]


def pair_slots(table: WordTable, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 2-grams of adjacent words: (slot, starts of each text)."""
    h = hashes[table.codes]
    if len(h) < 2:
        return np.zeros(0, np.int64), np.zeros(len(table.starts), np.int64)
    inner = np.ones(len(h) - 1, dtype=bool)
    cut = table.starts[1:-1]
    inner[cut[(cut > 0) & (cut < len(h))] - 1] = False
    slots = (mix(h[:-1] * np.uint64(3) + h[1:]) >> np.uint64(64 - BITS)).astype(np.int64)[inner]
    return slots, np.concatenate([[0], np.cumsum(inner), [inner.sum()]])[np.minimum(table.starts, len(h))]


def scores(table: WordTable, weights: np.ndarray) -> np.ndarray:
    """Uncalibrated log-odds of good quality; texts without words get the bias alone."""
    hashes = hash_words(table.words)
    owner, slot = character_grams(table.words)
    by_word = weights[(hashes >> np.uint64(64 - BITS)).astype(np.int64)].astype(np.float64)
    by_word += np.bincount(owner, weights[slot], len(table.words))
    pairs, starts = pair_slots(table, hashes)
    total = sum_by_text(by_word[table.codes], table.starts) + sum_by_text(weights[pairs], starts)
    return total / np.maximum(table.counts, 1) + weights[-1]


def sparse_rows(table: WordTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every text's distinct slots with their counts per word: (slots, values)."""
    hashes = hash_words(table.words)
    owner, slot = character_grams(table.words)
    order = np.argsort(owner, kind="stable")
    slot, gram_starts = slot[order], np.searchsorted(owner[order], np.arange(len(table.words) + 1))
    word_slot = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    pairs, pair_starts = pair_slots(table, hashes)
    for i, (a, b) in enumerate(zip(table.starts[:-1], table.starts[1:])):
        codes, n = np.unique(table.codes[a:b], return_counts=True)
        sizes = gram_starts[codes + 1] - gram_starts[codes]
        at = np.repeat(gram_starts[codes] - np.concatenate([[0], np.cumsum(sizes)])[:-1], sizes) + np.arange(sizes.sum())
        own = np.concatenate([word_slot[codes], slot[at], pairs[pair_starts[i]:pair_starts[i + 1]]])
        weight = np.concatenate([n, np.repeat(n, sizes), np.ones(pair_starts[i + 1] - pair_starts[i])])
        distinct, place = np.unique(own, return_inverse=True)
        yield distinct.astype(np.int32), (np.bincount(place, weight, len(distinct)) / max(b - a, 1)).astype(np.float32)


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 6, batch: int = 128) -> np.ndarray:
    """Weights of the hashed slots, then the bias; calibrated on every fifth row, which the weights never see.

    Rows of one label only, or none at all, give weights of 0 and the bias of that share.
    """
    weights, bias = np.zeros(1 << BITS), 0.0
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2 or len(labels) < 10:
        return np.append(weights, np.log(share / (1 - share))).astype(np.float32)
    own = [row for first, n in cuts(texts, PART_BYTES) for row in sparse_rows(word_table(texts.slice(first, n)))]
    unseen = np.arange(len(labels)) % 5 == 4
    rows, rng = np.flatnonzero(~unseen), np.random.default_rng(7)
    squares, bias_square = np.full(1 << BITS, 1e-6), 1e-6

    def picked(i: np.ndarray):
        slots, values = zip(*(own[k] for k in i))
        return np.concatenate(slots), np.concatenate(values), np.repeat(np.arange(len(i)), list(map(len, slots)))

    def log_odds(i: np.ndarray) -> np.ndarray:
        s, x, row = picked(i)
        return np.bincount(row, weights[s] * x, len(i)) + bias

    for _ in range(epochs):
        for i in np.array_split(rng.permutation(rows), max(1, len(rows) // batch)):
            s, x, row = picked(i)
            z = np.bincount(row, weights[s] * x, len(i)) + bias
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[i]
            touched, place = np.unique(s, return_inverse=True)
            g = np.bincount(place, error[row] * x) / len(i) + 1e-6 * weights[touched]
            squares[touched] += g * g
            weights[touched] -= 0.5 * g / np.sqrt(squares[touched])
            bias_square += error.mean() ** 2
            bias -= 0.1 * error.mean() / np.sqrt(bias_square)
    i = np.flatnonzero(unseen)
    z = np.concatenate([log_odds(part) for part in np.array_split(i, max(1, len(i) // batch))])
    slope, shift = calibrated(z, labels[i])
    return np.append(weights * slope, bias * slope + shift).astype(np.float32)


def calibrated(z: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make ``slope * z + shift`` the log-odds of ``labels`` (Platt's targets, Newton steps)."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = max(float(np.abs(z).mean()), 1e-9)
    x, theta = np.stack([z / scale, np.ones(len(z))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2), x @ (p - target) + 1e-6 * theta)
        theta -= step
        if np.abs(step).max() < 1e-8:
            break
    return (theta[0] / scale, theta[1]) if theta[0] > 0 else (1.0, 0.0)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (text, label), the same on every run.

    Of a document labelled twice one label counts, the larger; null labels and ids are left out.
    """
    marked = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(marked, "doc_id").select("doc_id", "text", "label")


def fitted(sample: DataFrame, fit_rows) -> np.ndarray:
    """Run ``fit_rows(texts, labels)`` in one task over a bounded ``sample``, which may be empty; the array that it returns."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())]))
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = fit_rows(as_array(rows["text"]), rows["label"].to_numpy().astype(np.float64))
        yield pa.RecordBatch.from_pydict({"model": pa.array([model.astype(np.float32).tobytes()], pa.binary())})

    rows = sample.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("label").cast("int"))
    found = rows.repartition(1).mapInArrow(train, "model binary").collect()  # no task runs on an empty sample
    return np.frombuffer(found[0][0], np.float32) if found else fit_rows(pa.array([], pa.string()), np.zeros(0)).astype(np.float32)


def quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights fitted to at most ``rows`` documents that ``labels`` (doc_id, quality 0/1) marks."""
    return fitted(labelled_sample(documents, labels, "quality", rows), fit)


def judge(documents: DataFrame, model: np.ndarray, text: str = "text", keep_at: float = KEEP_AT) -> DataFrame:
    """Add the struct column ``quality`` to documents: the base counts, base_failed, probability and kept.

    A null text has no words and so fails; a column of the same name is replaced.
    """
    fields = [*((name, "long") for name in BASE_FIELDS), ("base_failed", "boolean"), ("probability", "double"), ("kept", "boolean")]

    def verdicts(texts: pa.Array) -> pa.StructArray:
        table = word_table(texts)
        out = base_counts(texts, table)
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        p = 1 / (1 + np.exp(-np.clip(scores(table, model), -30, 30)))
        out |= {"base_failed": failed, "probability": p, "kept": ~failed & (p >= keep_at)}
        return pa.StructArray.from_arrays([pa.array(v) for v in out.values()], list(out))

    kind = "struct<" + ",".join(f"{n}:{'bigint' if t == 'long' else t}" for n, t in fields) + ">"
    return documents.withColumn("quality", F.arrow_udf(lambda texts: in_small_parts(verdicts, texts, PART_BYTES), kind)(F.col(text)))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every whole text of ``documents``, learnt from ``labels.quality``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and probability, one row per row.
    """
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(documents, load_table(spark, data_dir, "labels"))
    return judge(documents, model).select(
        "doc_id", *(f"quality.{c}" for c in BASE_FIELDS), "quality.base_failed", "quality.kept", "quality.probability")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents that pass the quality rules, columns unchanged."""
    model = quality_model(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    verdict = "quality" if "quality" not in docs.columns else "quality_verdict"
    judged = judge(docs.withColumnRenamed("quality", verdict), model)
    kept = judged.where("quality.kept").drop("quality")
    return kept.withColumnRenamed(verdict, "quality") if verdict != "quality" else kept
