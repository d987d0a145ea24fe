"""Fingerprints of whole texts by one-permutation MinHash, for estimating how alike two texts are.

Every run of ``SHINGLE`` words is hashed once. The hash picks one of ``BINS`` bins, and each bin keeps its
least value. An empty bin takes the value of a full one that a random walk shared by all texts leads to, so that
two texts fill it alike as often as their shingle sets overlap. Of each bin only ``BITS`` low bits are stored;
:func:`likeness` corrects for the bins whose bits agree by chance. With 512 bins the standard error is
about 0.02.

Words are runs of characters other than space and the controls 9 to 13, with A-Z in lower case. A text of fewer
words than a shingle has one shingle of all its words; texts without words, null included, are alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.llm.words import WordTable, as_array, cuts, hash_words, mix, word_table

BINS = 512
BITS = 4
SHINGLE = 5
#: Texts and bytes of text whose bins are filled together.
TEXTS, BYTES = 1024, 2 << 20
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all texts and the text that each belongs to."""
    words = hash_words(table.words)[table.codes] if len(table.codes) else np.zeros(0, np.uint64)
    counts = table.counts
    long = np.flatnonzero(counts >= SHINGLE)
    sizes = counts[long] - SHINGLE + 1
    owner = np.repeat(long, sizes)
    first = table.starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = np.zeros(len(owner), np.uint64)
    for j in range(SHINGLE):
        hashes = mix(hashes + words[first + j] + np.uint64(1))
    short = np.flatnonzero(counts < SHINGLE)
    alone = np.zeros(len(short), np.uint64)
    for j in range(SHINGLE - 1):
        has = counts[short] > j
        alone[has] = mix(alone[has] + words[table.starts[short[has]] + j] + np.uint64(1))
    return np.concatenate([hashes, mix(alone + np.uint64(2))]), np.concatenate([owner, short])


def filled(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row from full ones; the walk depends on the bin and the step alone."""
    own = bins != EMPTY
    at_row, at_bin = np.nonzero(~own)
    step = 0
    while len(at_row):  # each row has a full bin, so every walk ends
        step += 1
        donor = (mix(at_bin.astype(np.uint64) + np.uint64(step * BINS)) % np.uint64(BINS)).astype(np.int64)
        hit = own[at_row, donor]
        bins[at_row[hit], at_bin[hit]] = bins[at_row[hit], donor[hit]]
        at_row, at_bin = at_row[~hit], at_bin[~hit]
    return bins


def signatures(texts: pa.Array) -> np.ndarray:
    """Packed low bits of every text's bins, one row of bytes each."""
    table = word_table(texts, lower=True)
    hashes, owner = shingles(table)
    bins = np.full(len(texts) * BINS, EMPTY)
    np.minimum.at(bins, owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    bins = filled(bins.reshape(-1, BINS))
    # mixed with the bin, so that a value that fills several bins gives each its own bits
    low = (mix(bins + mix(np.arange(1, BINS + 1, dtype=np.uint64))) >> np.uint64(64 - BITS)).astype(np.uint8)
    return np.packbits(np.unpackbits(low[:, :, None], axis=2)[:, :, 8 - BITS:].reshape(len(texts), -1), axis=1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as binary: ``BINS * BITS`` bits."""

    def of_batch(texts: pa.Array) -> pa.Array:
        texts = as_array(texts).cast(pa.string())
        out = []
        for first, n in cuts(texts, BYTES):
            for start in range(first, first + n, TEXTS):
                out += [row.tobytes() for row in signatures(texts.slice(start, min(TEXTS, first + n - start)))]
        return pa.array(out, pa.binary())

    return F.arrow_udf(of_batch, "binary")(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share (0 to 1) of common shingles among all shingles of two texts, from their fingerprints.

    Null if either fingerprint is null.
    """

    def of_batch(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = as_array(a), as_array(b)
        known = a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(known)
        size = BINS * BITS // 8
        x, y = (np.frombuffer(b"".join(c.take(pa.array(rows)).to_pylist()), np.uint8).reshape(-1, size) for c in (a, b))
        same = ~np.unpackbits(x ^ y, axis=1).reshape(len(rows), BINS, BITS).any(axis=2)
        chance = 0.5 ** BITS
        out = np.zeros(len(a))
        out[rows] = np.clip((same.mean(axis=1) - chance) / (1 - chance), 0, 1)
        return pa.array(out, mask=~known)

    return F.arrow_udf(of_batch, "double")(one, other)
