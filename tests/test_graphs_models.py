"""Graph jobs against brute-force versions, and model quality on held-out seasons."""

from __future__ import annotations

import ast
import itertools
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from matchflow.plans import graphs


def _current_starting_sets(spark, data_dir):
    """Brute force in pandas: latest staged row per (fixture, team), start_xi ids."""
    pdf = spark.read.parquet(f"{data_dir}/staged_lineups.parquet").toPandas()
    pdf = pdf.sort_values("snapshot").groupby(["fixture", "team_id"]).tail(1)
    sets = {}
    for r in pdf.itertuples():
        try:
            xi = ast.literal_eval(r.start_xi)
        except (ValueError, SyntaxError):
            continue
        ids = {e["player"]["id"] for e in xi if e["player"].get("id") is not None}
        sets[(int(r.team_id), int(r.fixture))] = ids
    return sets


def test_similar_lineups_exact(spark, small_dir):
    sets = {k: v for k, v in _current_starting_sets(spark, small_dir).items() if len(v) >= 8}
    expected = set()
    for (ta, fa), (tb, fb) in itertools.combinations(sorted(sets), 2):
        if ta == tb and fa < fb:
            a, b = sets[(ta, fa)], sets[(tb, fb)]
            if len(a & b) / len(a | b) >= 0.8:
                expected.add((ta, fa, fb))
    got = {(r.team_id, r.fixture_a, r.fixture_b) for r in graphs.similar_lineups(spark, small_dir).collect()}
    assert got == expected


def test_pair_counts_brute_force(spark, small_dir):
    counts = {}
    for (team, _), ids in _current_starting_sets(spark, small_dir).items():
        for a, b in itertools.combinations(sorted(ids), 2):
            counts[(team, a, b)] = counts.get((team, a, b), 0) + 1
    expected = {k: v for k, v in counts.items() if v >= 3}
    got = {(r.team_id, r.player_a, r.player_b): r.matches_together
           for r in graphs.player_pair_appearances(spark, small_dir, min_matches=3).collect()}
    assert got == expected


def test_components_union_find(spark, small_dir):
    pdf = spark.read.parquet(f"{small_dir}/staged_lineups.parquet").toPandas()
    pdf = pdf.sort_values("snapshot").groupby(["fixture", "team_id"]).tail(1)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pdf.itertuples():
        ids = []
        for cell in (r.start_xi, r.substitutes):
            try:
                ids += [e["player"]["id"] for e in ast.literal_eval(cell) if e["player"].get("id") is not None]
            except (ValueError, SyntaxError):
                pass
        for x in ids:
            find(x)
        for x, y in zip(ids, ids[1:]):
            parent[find(x)] = find(y)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.player_id: (r.component_id, r.component_size)
           for r in graphs.teammate_components(spark, small_dir).collect()}
    assert got == expected


def test_pagerank_is_a_distribution(spark, small_dir):
    rows = graphs.team_pagerank(spark, small_dir).collect()
    assert abs(sum(r.score for r in rows) - 1) < 1e-9 and all(r.score > 0 for r in rows)


def test_similar_sets_share_a_signature_and_others_hardly_ever(spark):
    rng = random.Random(3)
    squads = [sorted(rng.sample(range(50), 11)) for _ in range(400)]
    for ids in squads[:60]:
        changed = rng.sample(ids, len(ids) - rng.randrange(3)) + rng.sample(range(50, 60), rng.randrange(3))
        squads.append(sorted(changed))
    for size in (15, 30, 60):
        squads += [list(range(size)), list(range(size + size // 5))]
    frame = spark.createDataFrame(list(enumerate(squads)), "n int, ids array<int>")
    signed = [set(r.s) for r in frame.select("n", graphs._signatures(F.col("ids"), 0.8).alias("s")).orderBy("n").collect()]
    pairs = [(a, b) for a in range(len(squads)) for b in range(a)]
    sets = [set(ids) for ids in squads]
    alike = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    compared = {(a, b) for a, b in pairs if signed[a] & signed[b]}
    assert len(alike) > 30 and alike <= compared
    assert len(compared) < len(pairs) / 100
