"""Graph analyses over lineups and results: teammate components, frequent
teammate pairs, near-identical lineups and PageRank of teams.

All iterate or join on Spark. Iterative jobs cut their lineage with
``DataFrame.checkpoint()`` into the shared checkpoint folder, so a lost
executor recomputes at most a few iterations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.components import connected_components
from matchflow.plans.common import current_lineups, played_matches, player_id
from matchflow.sources.tables import ensure_checkpoint_dir, load_table, run_dir


def _lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "staged_lineups")


def _ids(players) -> F.Column:
    return F.filter(F.transform(players, player_id), lambda x: x.isNotNull())


# --------------------------------------------------------------------------- components

def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the teammate graph (players linked when listed
    in the same lineup); component_id is the smallest player id reachable.

    Every player of a lineup is tied to its least one, which connects the same
    players as all pairs would.
    """
    cur = current_lineups(_lineups(spark, data_dir))
    ids = F.concat(F.coalesce(_ids(F.col("starters")), F.array()), F.coalesce(_ids(F.col("bench")), F.array()))
    ties = cur.select(ids.alias("ids")).select(F.explode("ids").alias("player_id"), F.array_min("ids").alias("least")).distinct()
    labels = connected_components(ties)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("int").alias("player_id"), F.col("component").cast("int").alias("component_id"), "component_size")


# --------------------------------------------------------------------------- frequent pairs

def _starting_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_lineups(_lineups(spark, data_dir))
    return cur.select("fixture_id", F.col("team_id_key").alias("team_id"),
                      F.array_sort(F.array_distinct(_ids(F.col("starters")))).alias("ids"))


def player_pair_appearances(spark: SparkSession, data_dir: str, min_matches: int = 10) -> DataFrame:
    """Pairs of teammates who started together in at least ``min_matches`` lineups.

    A pair can only reach the threshold if both players did, so lineups are
    first reduced to their frequent starters (a-priori pruning); pairs are
    then generated inside each lineup (at most one starting eleven's worth)
    and counted with map-side combine.
    """
    sets = _starting_sets(spark, data_dir)
    starts = sets.select("team_id", "fixture_id", F.explode("ids").alias("pid"))
    frequent = (starts.groupBy("team_id", "pid").agg(F.count("*").alias("n"))
                      .where(F.col("n") >= min_matches).select("team_id", "pid"))
    kept = (starts.join(frequent, ["team_id", "pid"], "left_semi")
                  .groupBy("team_id", "fixture_id").agg(F.array_sort(F.collect_list("pid")).alias("ids")))
    pairs = kept.select("team_id", F.explode(F.flatten(F.transform(
        "ids", lambda a, i: F.transform(F.slice(F.col("ids"), i + 2, F.size(F.col("ids"))),
                                        lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    counts = (pairs.groupBy("team_id", F.col("p.a").alias("player_a"), F.col("p.b").alias("player_b"))
                   .agg(F.count("*").alias("matches_together")))
    return counts.where(F.col("matches_together") >= min_matches).select(
        "team_id", F.col("player_a").cast("int"), F.col("player_b").cast("int"), "matches_together")


# --------------------------------------------------------------------------- similar lineups

def _signatures(ids: F.Column, t: float) -> F.Column:
    """Hashes of parts of a set, of which any two sets with Jaccard similarity >= ``t`` share one.

    Such sets of a and b members differ in (1 - t) / (1 + t) * (a + b) members at most. Players are dealt into more
    parts than that, so some parts agree whole. A set signs for every such difference to a set of a fitting size,
    rounded up to a power of two: with combinations of parts for small ones, with single parts beyond.
    """
    n = F.size(ids)

    def power(other: F.Column) -> F.Column:
        apart = F.floor((1 - t) / (1 + t) * (n + other) + 1e-9)
        return F.greatest(F.length(F.bin(F.greatest(apart, F.lit(1)) - 1)), F.lit(1))

    def signed(e: F.Column) -> F.Column:
        def part(i: F.Column, parts: F.Column) -> F.Column:
            return F.xxhash64(e, i, F.filter(ids, lambda p: F.pmod(F.xxhash64(p), parts) == i))

        def agreeing(parts: int, together: int) -> F.Column:
            hashes = F.array(*(part(F.lit(i), F.lit(parts)) for i in range(parts)))
            # as a lambda's variable, the parts are hashed once and not for every combination
            return F.flatten(F.transform(F.array(hashes), lambda h: F.array(*(
                F.xxhash64(F.lit(str(c)), *(h[i] for i in c)) for c in combinations(range(parts), together)))))

        parts = F.pow(F.lit(2), e).cast("int") + 1
        single = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: part(i, parts))
        return F.when(e == 1, agreeing(6, 4)).when(e == 2, agreeing(7, 3)).otherwise(single)

    least, most = F.ceil(t * n - 1e-9), F.floor(n / t + 1e-9)
    return F.flatten(F.transform(F.sequence(power(least), power(most)), signed))


def similar_lineups(spark: SparkSession, data_dir: str, t: float = 0.8, min_size: int = 8) -> DataFrame:
    """Pairs of a team's lineups whose starting sets have Jaccard similarity >= ``t``.

    Only lineups that share a signature are compared, and every such pair is
    verified exactly. Similar sets always share one, so every true pair is
    found; sets that merely have a few players in common hardly ever do.
    """
    path = run_dir(spark, "starting-sets")
    _starting_sets(spark, data_dir).write.parquet(path)
    sets = spark.read.parquet(path).where(F.size("ids") >= min_size)
    signed = sets.select("team_id", "fixture_id", F.explode(_signatures(F.col("ids"), t)).alias("signature"))
    a, b = signed.withColumnRenamed("fixture_id", "fixture_a"), signed.withColumnRenamed("fixture_id", "fixture_b")
    candidates = (a.join(b, ["team_id", "signature"]).where("fixture_a < fixture_b")
                  .select("team_id", "fixture_a", "fixture_b").distinct())
    sa = sets.select("team_id", F.col("fixture_id").alias("fixture_a"), F.col("ids").alias("ia"))
    sb = sets.select("team_id", F.col("fixture_id").alias("fixture_b"), F.col("ids").alias("ib"))
    similarity = F.size(F.array_intersect("ia", "ib")) / F.size(F.array_union("ia", "ib"))
    return (candidates.join(sa, ["team_id", "fixture_a"]).join(sb, ["team_id", "fixture_b"])
            .select("team_id", "fixture_a", "fixture_b", similarity.alias("similarity"))
            .where(F.col("similarity") >= t))


# --------------------------------------------------------------------------- pagerank

def team_pagerank(spark: SparkSession, data_dir: str, d: float = 0.85, tol: float = 1e-12,
                  max_iterations: int = 300) -> DataFrame:
    """PageRank of teams on the results graph: a beaten team passes credit to
    the team that beat it (weight 1; a draw passes 0.5 each way); teams with
    no outgoing weight spread their score evenly. Power iteration on Spark
    until the largest change is below ``tol``; fails if that is not reached in
    ``max_iterations`` rounds."""
    ensure_checkpoint_dir(spark)
    p = played_matches(load_table(spark, data_dir, "staged_fixtures"))
    gh, ga = F.col("goals_home"), F.col("goals_away")
    edges = p.select(F.explode(F.array(
        F.when(gh > ga, F.struct(F.col("away_id").alias("u"), F.col("home_id").alias("v"), F.lit(1.0).alias("w"))),
        F.when(gh < ga, F.struct(F.col("home_id").alias("u"), F.col("away_id").alias("v"), F.lit(1.0).alias("w"))),
        F.when(gh == ga, F.struct(F.col("home_id").alias("u"), F.col("away_id").alias("v"), F.lit(0.5).alias("w"))),
        F.when(gh == ga, F.struct(F.col("away_id").alias("u"), F.col("home_id").alias("v"), F.lit(0.5).alias("w"))),
    )).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    edges = edges.groupBy("u", "v").agg(F.sum("w").alias("w"))
    out_w = edges.groupBy("u").agg(F.sum("w").alias("out_weight"))
    # teams that no one has beaten or held pass their score to all; marked once, so that rounds read small tables only
    teams = (p.select(F.explode(F.array("home_id", "away_id")).alias("team_id")).distinct()
             .join(out_w.select(F.col("u").alias("team_id"), F.lit(False).alias("keeps")), "team_id", "left")
             .select("team_id", F.coalesce("keeps", F.lit(True)).alias("keeps")).checkpoint())
    trans = edges.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    n = teams.count()
    ranks = teams.select("team_id", "keeps", F.lit(1.0 / max(n, 1)).alias("score"))
    for i in range(max_iterations):
        dangling = (ranks.where("keeps")
                    .select(F.coalesce(F.sum("score"), F.lit(0.0))).scalar())
        flow = (ranks.join(trans, ranks["team_id"] == trans["u"])
                .groupBy(F.col("v").alias("team_id")).agg(F.sum(F.col("score") * F.col("p")).alias("flow")))
        new = (teams.join(flow, "team_id", "left")
               .select("team_id", "keeps", ((1 - d) / n + d * (F.coalesce("flow", F.lit(0.0)) + dangling / n))
                       .alias("score")))
        # Each round reads the previous ranks twice, so cut the lineage every
        # round or the plan would double in size per iteration.
        new = new.checkpoint()
        delta = (new.join(ranks.select("team_id", F.col("score").alias("old")), "team_id")
                    .select(F.max(F.abs(F.col("score") - F.col("old")))).first()[0])
        ranks = new
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank changes by {delta} after {max_iterations} rounds")
    return ranks.select(F.col("team_id").cast("bigint"), "score")


__all__ = ["teammate_components", "player_pair_appearances", "similar_lineups", "team_pagerank"]
