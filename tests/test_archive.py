"""The archive of match details: versions, and snapshots rebuilt from them. Small responses are made up for these tests."""

from __future__ import annotations

import json

import pytest

from matchflow.plans.archive import DETAIL_FEEDS, archive_details, detail_archive, rebuilt_snapshot
from matchflow.sources.tables import load_table

SCHEMA = ("request_id long, snapshot string, landed_at timestamp, status int, parameters struct<fixture:string>, "
          "response array<struct<team:string,values:array<string>>>")


def counted(rows):
    """(fixture, snapshot) -> the response that counts, by plain rules."""
    best = {}
    for r in rows:
        if (r["status"] is None or r["status"] == 200) and r["parameters"] and r["parameters"]["fixture"] is not None and r["response"] is not None:
            key = r["parameters"]["fixture"], r["snapshot"]
            best[key] = max(best.get(key, r), r, key=lambda x: (x["landed_at"], x["request_id"]))
    return best


def canonical(response):
    return sorted(json.dumps(i, sort_keys=True) for i in response)


def expected(rows):
    out, last = [], {}
    for (fixture, snapshot), r in sorted(counted(rows).items()):
        content = canonical(r["response"])
        if fixture in last and last[fixture][0] == content:
            last[fixture][1][2:4] = snapshot, last[fixture][1][3] + 1
        else:
            version = [fixture, snapshot, snapshot, 1, len(content), r["request_id"]]
            out.append(version)
            last[fixture] = content, version
    return sorted(map(tuple, out))


def plain(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def check(feed, path):
    rows = plain(feed)
    archive = archive_details(feed, path)
    columns = ("fixture", "first_snapshot", "last_snapshot", "snapshots", "items", "request_id")
    assert sorted(map(tuple, archive.select(*columns).collect())) == expected(rows)
    best = counted(rows)
    for snapshot in {s for _, s in best}:
        rebuilt = {r["fixture"]: canonical(r["response"]) for r in plain(rebuilt_snapshot(archive, snapshot))}
        assert rebuilt == {f: canonical(r["response"]) for (f, s), r in best.items() if s == snapshot}


def test_versions_by_content(spark, scratch):
    a, b, none = ("a", ["1", None]), ("b", ["1", "2"]), ("a", None)
    rows = [("7", "w1", [a, b]), ("7", "w2", [b, a]), ("7", "w4", [b, a, a]), ("7", "w5", [a, b]), ("7", "w6", [a, ("b", ["2", "1"])]),
            ("8", "w1", []), ("8", "w3", []), ("8", "w4", [none]), ("8", "w5", [("a", [])]), ("8", "w6", [None]), ("9", "w2", None), (None, "w1", [a])]
    landed = [(i, s, f"2025-01-01 00:00:{i:02}", None if i % 2 else 200, None if f is None else (f,), r) for i, (f, s, r) in enumerate(rows)]
    landed += [(90, "w1", "2025-01-02 00:00:00", 500, ("7",), [a]), (91, "w2", "2024-01-01 00:00:00", 200, ("7",), [a]),  # failed; landed before
               (92, "w5", "2025-01-01 00:00:03", 200, ("7",), [b]), (93, "w1", "2025-01-01 00:00:05", 200, ("8",), [b])]  # before; a tie won by the greater id
    frame = spark.createDataFrame([(i, s, at, st, p, r) for i, s, at, st, p, r in landed], SCHEMA.replace("landed_at timestamp", "landed_at string"))
    check(frame.withColumn("landed_at", frame.landed_at.cast("timestamp")), f"{scratch}/archive")


@pytest.mark.parametrize("feed", sorted(DETAIL_FEEDS))
def test_snapshots_of_the_feeds_are_rebuilt(spark, small_dir, scratch, feed):
    check(load_table(spark, small_dir, DETAIL_FEEDS[feed]), f"{scratch}/archive")


def test_both_feeds_are_listed(spark, small_dir):
    listed = detail_archive(spark, small_dir).groupBy("feed").sum("snapshots").collect()
    assert {r[0]: r[1] for r in listed} == {f: len(counted(plain(load_table(spark, small_dir, t)))) for f, t in DETAIL_FEEDS.items()}
