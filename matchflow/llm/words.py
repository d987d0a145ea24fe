"""Words of whole texts as Arrow and NumPy tables, a batch at a time.

A word is a run of characters other than space and the controls 9 to 13. Each
batch becomes one table of its distinct words plus, for every word occurrence,
the position of its word in that table. Whatever depends on a word alone is
then worked out once per distinct word and joined back by position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass
class WordTable:
    """Distinct ``words``; ``codes`` names the word of each occurrence; text i owns codes[starts[i]:starts[i + 1]]."""

    words: pa.StringArray
    codes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.starts)


def as_array(column) -> pa.Array:
    """One contiguous array, whichever way Arrow delivered the column."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def word_table(texts, lower: bool = False) -> WordTable:
    """Split ``texts`` (null: no words) into words; ``lower`` turns A-Z into a-z first."""
    texts = pc.fill_null(as_array(texts).cast(pa.string()), "")
    if lower:
        texts = pc.ascii_lower(texts)
    split = pc.ascii_split_whitespace(texts)
    offsets = split.offsets.to_numpy().astype(np.int64)
    coded = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    offsets = offsets - offsets[0]
    codes = coded.indices.to_numpy(zero_copy_only=False)
    words = coded.dictionary
    empty = np.flatnonzero(pc.equal(words, "").to_numpy(zero_copy_only=False))
    if len(empty):  # outer white space leaves empty pieces
        is_word = codes != empty[0]
        offsets = np.concatenate([[0], np.cumsum(is_word)])[offsets]
        codes = codes[is_word]
    return WordTable(words, codes, offsets)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """64-bit hashes of the distinct words, equal on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``starts``; 0 for a text without any."""
    total = np.zeros((len(starts) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        total[full] = np.add.reduceat(values, starts[:-1][full], axis=0, dtype=np.float64)
    return total


def word_counts(texts) -> np.ndarray:
    """Number of words of each text (null: 0), counted on the bytes without making the words."""
    texts = pc.fill_null(as_array(texts).cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.int64)
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    starts = starts - starts[0]
    in_word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    first = starts[:-1][np.diff(starts) > 0]
    begins[first] = in_word[first]
    total = np.concatenate([[0], np.cumsum(begins)])
    return total[starts[1:]] - total[starts[:-1]]


def cuts(texts: pa.Array, size: int = 12 << 20) -> list[tuple[int, int]]:
    """Consecutive (first, number) ranges of ``texts`` with about ``size`` bytes each, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    out, first, before = [], 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        out.append((first, last - first))
        first, before = last, int(ends[last - 1])
    return out


def small_batches(batches, column: str = "text"):
    """Record batches cut so that the texts of each fit in memory several times over."""
    for batch in batches:
        for first, n in cuts(batch[column]):
            yield batch.slice(first, n)


def in_small_parts(values_of, texts: pa.Array, size: int = 12 << 20) -> pa.Array:
    """``values_of`` applied to ``texts`` a part of about ``size`` bytes at a time."""
    parts = [values_of(texts.slice(first, n)) for first, n in cuts(texts, size)]
    return pa.concat_arrays(parts) if parts else values_of(texts)
