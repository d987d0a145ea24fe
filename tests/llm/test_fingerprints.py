"""Fingerprints against exact shingle sets. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

from matchflow.llm.fingerprints import BINS, BITS, SHINGLE, fingerprint, likeness

ODD = [None, "", " \t\n", "one", "ONE ", "a b c", "a b c d e", "a b c d e f", "é é ́x\xa0y 😀", "w " * 3000, "w " * 50]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


def test_likeness_follows_the_shared_shingles(spark):
    rng = random.Random(3)
    pairs = [(a, b) for a in ODD for b in ODD]
    for size in (6, 20, 80, 400, 3000):
        for share in (0, 0.02, 0.1, 0.5, 1):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            changed = [f"v{i}" if i < share * size else w for i, w in enumerate(words)]
            pairs.append((" ".join(words), " ".join(changed)))
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    rows = rows.select("id", fingerprint(rows.a).alias("x"), fingerprint(rows.b).alias("y"))
    found = rows.select("id", "x", "y", likeness(rows.x, rows.y).alias("alike")).collect()
    errors = []
    for row in found:
        one, other = map(shingle_set, pairs[row.id])
        exact = len(one & other) / len(one | other)
        assert len(row.x) == BINS * BITS // 8
        if exact == 1:
            assert row.x == row.y and row.alike == 1
        # two sets of few shingles meet in few bins, whose values fill the others: a coarser estimate
        assert abs(row.alike - exact) < (0.12 if min(len(one), len(other)) > 50 else 0.5 if exact else 0.1), (pairs[row.id], row.alike, exact)
        errors.append(row.alike - exact)
    assert abs(sum(errors) / len(errors)) < 0.02


def test_missing_fingerprints_have_no_likeness(spark):
    rows = spark.createDataFrame([(b"\0" * (BINS * BITS // 8), None), (None, None)], "a binary, b binary")
    assert [r[0] for r in rows.select(likeness(rows.a, rows.b)).collect()] == [None, None]
