"""Conversation repair against a plain search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from matchflow.llm import conversations as conv

SCHEMA = "conv_id long, turn long, role string, text string"


def sound(initials: str) -> bool:
    return re.fullmatch("(s?(ua)+)?", initials) is not None


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Least (cost, edits) by trying edits in order of cost; also the repaired role:text lines."""
    faults = faults_of(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, path, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and sound(roles):
            return cost, path, "\n".join(lines)
        key = (i, roles[-1:], len(roles) == 1)
        if key in done:
            continue
        done.add(key)
        options = [("I", i, r, f"{r}:", 2) for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            options.append(("D", i + 1, "", None, 3))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                options.append(("K", i + 1, role or "?", f"{role}:{text}", more))
                options += [("R", i + 1, r, f"{r}:{text}", 2 + more) for r in ("user", "assistant")]
        for edit, at, role, line, price in options:
            new = roles + role[:1]
            if any(sound(new + end) for end in ("", "a", "ua")):
                heapq.heappush(heap, (cost + price, path + edit, at, new, lines + ((line,) if line is not None else ())))


def order(row):
    turn, role, text = row
    return (turn is not None, turn or 0, role, hashlib.sha256(text.encode()).digest())


def made_up(rng, n):
    texts = ["Yes.", "No!", "cut of", " \t", "", "Why?", "ends. \n", "é", "x" * 50]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "User"]
    return [(rng.choice([None, *range(n), *range(n)]), rng.choice(roles), rng.choice([None, *texts, *(f"own {i}." for i in range(30))]))
            for _ in range(n)]


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=order)
    faults = faults_of(rows)
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit, text = cheapest(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def repaired(turns):
    report = conv.repair_report(turns)
    hashes = conv.conversation_hashes(conv.repaired_turns(turns, report))
    return {r[0]: tuple(r)[1:] for r in report.join(hashes, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest()))).collect()}


@pytest.mark.parametrize("partitions", [None, 40])  # many partitions cut conversations apart
def test_repairs_are_the_cheapest(spark, partitions):
    rng = random.Random(5)
    turns = {c: made_up(rng, n) for c, n in enumerate([1, 1, 2, 2, 3, 3, 3, 4, 5, 5, 6, 7, 8, 9, 20, 45, 70])}
    rows = spark.createDataFrame([(c, *t) for c, ts in turns.items() for t in ts], SCHEMA).withColumn("audit", F.lit("clash"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        if partitions:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        found = repaired(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for c, ts in turns.items():
        assert found[c] == expected(ts), (c, ts)


def test_no_turns_at_all(spark):
    assert repaired(spark.createDataFrame([], SCHEMA)) == {}
