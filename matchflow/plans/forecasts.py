"""What teams' chances deserved, and how current seasons may end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions import read_number
from matchflow.functions.poisson import more_or_equal
from matchflow.plans.common import current_statistics, first_entry_value, played_matches, team_matches
from matchflow.plans.feeds import current_matches
from matchflow.sources.tables import load_table

EXPECTED_GOALS = "Expected Goals"
#: Simulated seasons: 10,000, so that a share's standard error is 0.005 at most.
BLOCKS, RUNS = 20, 500


def expected_points_of(staged_fixtures: DataFrame, staged_statistics: DataFrame) -> DataFrame:
    """Points won and points deserved per league, season and team, over matches with both teams' expected goals.

    A team deserves 3 points times its chance to win plus its chance to draw, if both sides score by chance around
    their expected goals.
    """
    value = read_number(first_entry_value(F.col("entries"), EXPECTED_GOALS))
    chances = (current_statistics(staged_statistics).select("fixture_id", "team_id_key", value.alias("value")).where("value >= 0")
               .groupBy("fixture_id").agg(F.map_from_entries(F.collect_list(F.struct("team_id_key", "value"))).alias("chances")))
    matches = (played_matches(staged_fixtures).join(chances, "fixture_id")
               .withColumn("xg_home", F.try_element_at("chances", "home_id")).withColumn("xg_away", F.try_element_at("chances", "away_id"))
               .where("xg_home IS NOT NULL AND xg_away IS NOT NULL")
               .withColumn("home", more_or_equal(F.col("xg_home"), F.col("xg_away"))))
    home = F.col("side") == "home"
    win = F.when(home, F.col("home.more")).otherwise(1 - F.col("home.more") - F.col("home.equal"))
    return (team_matches(matches, keep=["league_id", "season", "xg_home", "xg_away", "home"])
            .groupBy("league_id", "season", "team_id")
            .agg(F.count("*").alias("played"), F.sum("points").cast("long").alias("points"), F.sum(3 * win + F.col("home.equal")).alias("expected_points"),
                 F.sum("goals_for").cast("long").alias("goals_for"), F.sum(F.when(home, F.col("xg_home")).otherwise(F.col("xg_away"))).alias("expected_goals")))


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the points that each team won with those that its chances deserved."""
    return expected_points_of(load_table(spark, data_dir, "staged_fixtures"), load_table(spark, data_dir, "staged_statistics"))


# ---- simulated seasons

def open_seasons(matches: DataFrame) -> DataFrame:
    """One row per league season with a played match: league_id, season, its ``teams`` with their record so far and
    its ``remaining`` matches with the mean goals of both sides.

    A side's mean is half the sum of its goals and its opponent's goals against, per played match; a team yet to
    play takes the league season's average.
    """
    season = ["league_id", "season"]
    record = F.when(F.col("played"), F.struct("points", "goals_for", "goals_against"))
    teams = (team_matches(matches, keep=[*season, "played"]).groupBy(*season, "team_id")
             .agg(*(F.coalesce(F.sum(record[c]), F.lit(0)).alias(c) for c in ("points", "goals_for", "goals_against")), F.count(record).alias("n"))
             .groupBy(*season).agg(F.array_sort(F.collect_list(F.struct("team_id", "points", "goals_for", "goals_against", "n"))).alias("teams"),
                                   F.sum("goals_for").alias("goals"), F.sum("n").alias("n"))
             .where("n > 0"))
    remaining = (matches.where("NOT played").groupBy(*season)
                 .agg(F.array_sort(F.collect_list(F.struct("home_id", "away_id", "fixture_id"))).alias("remaining")))
    return teams.join(remaining, season, "left").select(*season, "teams", (F.col("goals") / F.col("n")).alias("average"), "remaining")


def simulated(season: dict, block: int) -> dict[str, np.ndarray]:
    """Sums over ``RUNS`` endings of one league season, by team: points, position, times first."""
    teams = season["teams"]
    place = {t["team_id"]: i for i, t in enumerate(teams)}
    n = np.array([t["n"] for t in teams])
    scored, conceded = (np.where(n > 0, np.array([t[c] for t in teams]) / np.maximum(n, 1), season["average"]) for c in ("goals_for", "goals_against"))
    home, away = (np.array([place[m[c]] for m in season["remaining"] or []], int) for c in ("home_id", "away_id"))
    rng = np.random.default_rng([(season["league_id"] or 0) % 2**64, (season["season"] or 0) % 2**64, block])
    goals = [rng.poisson(((scored[a] + conceded[b]) / 2)[:, None], (len(a), RUNS)) for a, b in ((home, away), (away, home))]
    points, goals_for, goals_against = (np.repeat(np.array([[t[c]] for t in teams], np.int64), RUNS, axis=1) for c in ("points", "goals_for", "goals_against"))
    for side, own, other in ((home, *goals), (away, *goals[::-1])):
        np.add.at(points, side, 3 * (own > other) + (own == other))
        np.add.at(goals_for, side, own)
        np.add.at(goals_against, side, other)
    width = int(max(goals_for.max(), goals_against.max())) + 1
    order = (points * 2 * width + goals_for - goals_against + width) * width + goals_for
    position = np.array([1 + (order > own).sum(axis=0) for own in order])
    return {"points": points.sum(axis=1), "position": position.sum(axis=1), "first": (position == 1).sum(axis=1)}


def season_projection_of(matches: DataFrame) -> DataFrame:
    """Expected final points, position and title chance of every team, from simulated endings of its season.

    Teams level on points, goal difference and goals share a position. The random numbers depend on league, season
    and block alone, so that reruns agree.
    """

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for season in batch.to_pylist():
                ids = [t["team_id"] for t in season["teams"]]
                yield pa.RecordBatch.from_pydict({
                    "league_id": [season["league_id"]] * len(ids), "season": pa.array([season["season"]] * len(ids), pa.int32()), "team_id": ids,
                    **simulated(season, season["block"])})

    seasons = open_seasons(matches)
    spread = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number, as the rows are few but slow
    sums = (seasons.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).repartition(spread, "league_id", "season", "block")
            .mapInArrow(simulate, "league_id long, season int, team_id long, points long, position long, first long")
            .groupBy("league_id", "season", "team_id")
            .agg(*((F.sum(c) / (BLOCKS * RUNS)).alias(name) for c, name in (("points", "expected_points"), ("position", "expected_position"), ("first", "title_share")))))
    counts = (team_matches(matches, keep=["league_id", "season", "played"]).groupBy("league_id", "season", "team_id")
              .agg(F.coalesce(F.sum(F.when(F.col("played"), F.col("points"))), F.lit(0)).cast("long").alias("points"),
                   F.count_if(~F.col("played")).alias("remaining")))
    return (sums.join(counts, ["league_id", "season", "team_id"])
            .select("league_id", "season", "team_id", "points", "remaining", "expected_points", "expected_position", "title_share"))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the final table of every league season of the landed match feed."""
    return season_projection_of(current_matches(load_table(spark, data_dir, "fixture_feed")))
