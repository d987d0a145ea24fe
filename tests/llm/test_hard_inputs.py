"""Missing labels, clashing column names and long texts full of matches. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from matchflow.llm import disclosure, mixing, ngram_join, quality, toxicity

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def test_without_labels_every_document_is_still_judged(spark, scratch):
    rows = [(1, "a b c " * 30, "s"), (2, None, "s"), (3, " ".join(f"w{i}" for i in range(80)), None)]
    for name, documents in (("some", rows), ("none", [])):
        spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/{name}/labels.parquet")
        judged = quality.judged_documents(spark, f"{scratch}/{name}").select("doc_id", "base_failed", "kept").collect()
        assert sorted(map(tuple, judged)) == [(1, True, False), (2, True, False), (3, False, True)][:len(documents)]
        scores = {r.score for r in toxicity.toxic_documents(spark, f"{scratch}/{name}").collect()}
        assert scores == ({0.5} if documents else set())


@pytest.mark.parametrize("stage", [disclosure.mask_personal_data, ngram_join.keep_one, mixing.mix])
def test_extra_columns_stay_whatever_their_names(spark, stage):
    names = ["terms", "base", "spans", "text_key", "near", "row", "key", "copies", "_pick", "a.b"]
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(i, f"{text} {i} " + "mail me@example.org now", "s", *(f"{n} {i}" for n in names)) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    found = stage(spark, docs, "").collect()
    assert found and found[0].__fields__ == docs.columns
    assert all(row[3:] == tuple(f"{n} {row.doc_id}" for n in names) for row in found)


def test_places_of_many_matches(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["ab", "1", " ", "é", "😀", "."]) for _ in range(n)) for n in (0, 1, 50, 2000)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, found in frame.select("text", disclosure.matches(frame.text, "[ab1]+")).collect():
        assert [tuple(m) for m in found] == [(m.start(), m.end(), m[0]) for m in re.finditer("[ab1]+", text)]


def test_masks_of_overlapping_spans(spark):
    rng = random.Random(8)
    text = "".join(rng.choice("abé😀 ") for _ in range(30_000))
    starts = [rng.randrange(len(text)) for _ in range(700)]
    spans = [("x" if s % 2 else "y", s, min(len(text), s + rng.randrange(1, 60))) for s in starts]
    expected, at = "", 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            expected += text[at:start] + f"<{kind}>"
        at = max(at, end)
    frame = spark.createDataFrame([(text, spans), (text, []), ("", [])], f"text string, spans array<{disclosure.SPAN}>")
    found = [r[0] for r in frame.select(disclosure.masked(frame.text, frame.spans)).collect()]
    assert found == [expected + text[at:], text, ""]
