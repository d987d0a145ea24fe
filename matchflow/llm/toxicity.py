"""Toxicity of whole texts by a factorization machine over hashed terms.

Each word brings three terms: the word without outer punctuation and its first
four and five characters, so that inflected forms share evidence. Terms are
hashed, and only slots whose documents differ clearly between the two labels
take part, be it among all documents or among those that hold a telling slot
already. Besides a weight, every slot has a short vector, and each pair of
slots in a text adds the product of their vectors. The machine so learns that
two terms are worse together than apart (an insult beside a group's name),
which a sum of weights cannot state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.quality import calibrated, fitted, labelled_sample
from matchflow.llm.words import WordTable, hash_words, in_small_parts, mix, word_table
from matchflow.sources.tables import load_table

#: Labelled documents that the machine is fitted to, at most: those with the smallest id hashes.
TRAIN_ROWS = 8_000
BITS = 22
FACTORS = 4
TOXIC_AT = 0.7
#: Standard errors by which a slot's share of toxic and other documents must differ.
CLEAR = 5.0
PUNCTUATION = ".,;:!?\"'()[]{}*#&%$|<>-_"


def term_slots(words: pa.StringArray) -> np.ndarray:
    """Slots of the three terms of each distinct word."""
    bare = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    terms = [bare, pc.utf8_slice_codeunits(bare, 0, 4), pc.utf8_slice_codeunits(bare, 0, 5)]
    hashed = [mix(hash_words(t) + np.uint64(i)) >> np.uint64(64 - BITS) for i, t in enumerate(terms)]
    return np.stack(hashed, axis=1).astype(np.int64)


def present(table: WordTable, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, slot) pairs in order; with ``known`` (sorted slots) only those, as positions in it."""
    slots = term_slots(table.words) if len(table.words) else np.zeros((0, 3), np.int64)
    counted = np.ones(slots.shape, dtype=bool)
    if known is not None:
        at = np.minimum(np.searchsorted(known, slots), max(len(known) - 1, 0))
        counted = known[at] == slots if len(known) else np.zeros(slots.shape, dtype=bool)
        slots = at
    told = counted.any(axis=1)
    hit = np.flatnonzero(told[table.codes])
    text = np.searchsorted(table.starts, hit, side="right") - 1
    codes = table.codes[hit]
    pairs = np.unique(((text[:, None] << BITS) + slots[codes])[counted[codes]])
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def machine(text: np.ndarray, slot: np.ndarray, rows: int, model: np.ndarray) -> np.ndarray:
    """Log-odds of each of ``rows`` texts from its slots; the model's last row holds the bias."""
    own = model[slot, 1:]
    sums = np.stack([np.bincount(text, own[:, f], rows) for f in range(1 + FACTORS)], axis=1)
    alike = np.bincount(text, (own[:, 1:] ** 2).sum(axis=1), rows)
    return model[-1, 1] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - alike)


def log_odds(table: WordTable, model: np.ndarray) -> np.ndarray:
    """Log-odds of toxicity; a row of ``model`` holds a slot, its weight and its vector."""
    text, slot = present(table, model[:-1, 0].astype(np.int64))
    return machine(text, slot, len(table.starts) - 1, model)


def telling(text: np.ndarray, slot: np.ndarray, labels: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots that clearly more of the toxic texts ``among`` all hold than of the others, and those of which it is the reverse."""
    toxic, other = (np.bincount(slot[among[text] & (labels[text] == y)], minlength=1 << BITS) for y in (1, 0))
    n_toxic, n_other = max(labels[among].sum(), 1), max((1 - labels[among]).sum(), 1)
    rate = (toxic + other) / (n_toxic + n_other)
    error = np.sqrt(rate * (1 - rate) * (1 / n_toxic + 1 / n_other)) + 1e-12
    differ = np.where(toxic + other > 4, (toxic / n_toxic - other / n_other) / error, 0)
    return np.flatnonzero(differ > CLEAR), np.flatnonzero(differ < -CLEAR)


def telling_slots(text: np.ndarray, slot: np.ndarray, labels: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Slots that tell the labels apart by themselves, or beside one that does, in order."""
    alone = telling(text, slot, labels, among)
    known = list(alone)
    for slots in alone:
        beside = np.zeros(len(labels), dtype=bool)
        beside[text[np.isin(slot, slots)]] = True
        beside &= among
        if min(labels[beside].sum(), (1 - labels[beside]).sum()) >= CLEAR ** 2:  # fewer texts show no clear difference
            known += telling(text, slot, labels, beside)
    return np.unique(np.concatenate(known))


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 60, batch: int = 64) -> np.ndarray:
    """Fit the machine by adaptive gradient steps and calibrate it on every fifth row, which the steps never see.

    Rows of one label only, or none at all, give a constant score of that share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    constant = np.array([[-1, np.log(share / (1 - share))] + [0.0] * FACTORS])
    if len(np.unique(labels)) < 2 or len(labels) < 10:
        return constant
    unseen = np.arange(len(labels)) % 5 == 4
    table = word_table(texts)
    text, slot = present(table)
    known = telling_slots(text, slot, labels, ~unseen)
    rng = np.random.default_rng(11)
    model = np.concatenate([np.column_stack([known, np.zeros(len(known)), rng.normal(0, 0.05, (len(known), FACTORS))]), constant])
    text, slot = present(table, known)
    starts = np.searchsorted(text, np.arange(len(labels) + 1))
    squares, rates = np.full((len(model), 1 + FACTORS), 1e-6), np.array([0.1] + [0.02] * FACTORS)
    for _ in range(epochs):
        for i in np.array_split(rng.permutation(np.flatnonzero(~unseen)), max(1, len(labels) // batch)):
            n = starts[i + 1] - starts[i]
            row = np.repeat(np.arange(len(i)), n)
            own = slot[np.repeat(starts[i] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            miss = (1 / (1 + np.exp(-np.clip(machine(row, own, len(i), model), -30, 30))) - labels[i]) / len(i)
            vectors = model[own, 2:]
            sums = np.stack([np.bincount(row, vectors[:, f], len(i)) for f in range(FACTORS)], axis=1)
            pull = miss[row][:, None] * np.concatenate([np.ones((len(own), 1)), sums[row] - vectors], axis=1)
            g = np.stack([np.bincount(own, pull[:, f], len(model)) for f in range(1 + FACTORS)], axis=1).astype(np.float64)
            g[-1, 0] = miss.sum()
            g[:-1] += 1e-4 * model[:-1, 1:] * (g[:-1, :1] != 0)
            squares += g * g
            model[:, 1:] -= rates * g / np.sqrt(squares)
    slope, shift = calibrated(machine(text, slot, len(labels), model)[unseen], labels[unseen])
    model[:, 1] *= slope
    model[:, 2:] *= np.sqrt(slope)
    model[-1, 1] += shift
    return model


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> np.ndarray:
    """Fit to at most ``rows`` documents that ``labels`` (doc_id, toxic 0/1) marks."""
    return fitted(labelled_sample(documents, labels, "toxic", rows), lambda x, y: fit(x, y).ravel()).reshape(-1, 2 + FACTORS)


def toxicity(text: Column, model: np.ndarray) -> Column:
    """Probability (0 to 1) that a text is toxic; null and empty texts get the share that the bias states."""

    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(log_odds(word_table(texts), model), -30, 30))))

    return F.arrow_udf(lambda texts: in_small_parts(probability, texts), "double")(text)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every whole text of ``documents``, learning from ``labels.toxic`` outside the held-out third.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7), one
    row per row. A null doc_id is in no fold, so held_out is false there.
    """
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    model = toxicity_model(documents, labels)
    return (documents.withColumn("score", toxicity(F.col("text"), model))
            .select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
                    "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted")))
