"""Phrase counts and scores against plain counting. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from matchflow.llm import collocations as col


def expected(rows, minimum, most):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= minimum}
        whole = set()
        for p, a in phrases.items():
            whole |= {q for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (q := p[i:j]) != p and a >= phrases[q]}
        ranked = []
        for p, a in phrases.items():
            if p not in whole:
                score, _, left, right = min((1000 * a * n[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("arcs", [col.ARCS, 50])  # few arcs: automata are united and sent often
def test_equals_plain_counting(spark, monkeypatch, arcs):
    monkeypatch.setattr(col, "ARCS", arcs)
    monkeypatch.setattr(col, "BYTES", 3000)
    monkeypatch.setattr(col, "RANGE_WORDS", 100)
    rng = random.Random(11)
    rows = [(None, "en"), ("", "en"), (" \t\n", None), ("...", "x"), ("one", "en"), ("a " * 3000, "en"), ("a b " * 500, None), ("É é\xa0ü. É é\xa0ü", "fr"), ("a b, a b", "")]
    for i in range(300):
        stock = ["the", "The", "of", "cat", "sat", "x-1", "é", "don't", "new york city", "as well as the", *(f"w{j}" for j in range(30))]
        text = "".join(rng.choice(stock) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "! "]) for _ in range(rng.randrange(60)))
        rows.append((text, rng.choice(["en", "en", "fr", None, "und"])))
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, word string").repartition(5)
    found = col.collocations(frame, 4, 40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 4, 40)


def test_words_spelled_like_a_language(spark):
    rows = [("nous de en es la de es", "fr"), ("es de en und la fr es", "de"), ("de en es la und de fr", "es"), ("und en de la fr es", None)] * 5
    found = col.collocations(spark.createDataFrame(rows, "text string, lang string"), 4, 40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 4, 40)


def test_no_texts(spark):
    assert col.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 10**12 + 7, 10**14 + 3, 10**13 + 1, 10**13 + 9
    rows = spark.createDataFrame([(a, n, [(1, l, r), (2, l, r)])], "a long, n long, cuts array<struct<cut:int,l:bigint,r:bigint>>")
    assert col.worst_cut(rows).select("l", "r", "score").collect() == [(l, r, 1000 * a * n // (l * r))]
