"""Player ratings from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.ridge import solve_ridge
from matchflow.plans.common import current_lineups, played_matches, player_id
from matchflow.sources.tables import load_table, run_dir

PENALTY = 100.0
ACCURACY = 2e-5


def starts_of(staged_fixtures: DataFrame, staged_lineups: DataFrame) -> DataFrame:
    """One row per starter and played match in which both teams have starters: fixture_id, player_id, side
    (1 home, -1 away), the match's goals_home - goals_away as ``margin``, league_id and season."""
    ids = F.array_distinct(F.filter(F.transform("starters", player_id), lambda i: i.isNotNull()))
    lineups = current_lineups(staged_lineups).select("fixture_id", F.col("team_id_key").alias("team"), ids.alias("ids")).where(F.size("ids") > 0)
    matches = played_matches(staged_fixtures).select("fixture_id", "league_id", "season", "home_id", "away_id", (F.col("goals_home") - F.col("goals_away")).alias("margin"))
    side = F.when(F.col("team") == F.col("home_id"), 1).when(F.col("team") == F.col("away_id"), -1)
    both = (matches.join(lineups, "fixture_id").withColumn("side", side).where("side IS NOT NULL")
            .groupBy("fixture_id").agg(*(F.first(c).alias(c) for c in ("margin", "league_id", "season")), F.collect_list(F.struct("side", "ids")).alias("teams"))
            .where(F.size("teams") == 2))
    return (both.select("fixture_id", "margin", "league_id", "season", F.inline("teams"))
            .select("fixture_id", "margin", "side", F.explode("ids").alias("player_id"), "league_id", "season"))


def player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate players by the goal difference of the matches they start, adjusted for team-mates and opponents.

    A match's margin is the home advantage plus the ratings of the home starters minus those of the away starters.
    Ratings are penalised, so that players with few starts stay near 0.
    """
    path = run_dir(spark, "starts")
    starts_of(load_table(spark, data_dir, "staged_fixtures"), load_table(spark, data_dir, "staged_lineups")).write.parquet(path)
    starts = spark.read.parquet(path)
    entries = starts.select(F.col("fixture_id").alias("row"), F.col("player_id").alias("key"), F.col("side").alias("value"))
    # a league's matches of one season are played by the same few hundred players
    targets = starts.groupBy(F.col("fixture_id").alias("row")).agg(
        F.first("margin").alias("target"), F.first(F.struct("league_id", "season")).alias("part"))
    ratings, _ = solve_ridge(spark, entries, targets, PENALTY, ACCURACY)
    played = starts.groupBy("player_id").agg(F.count("*").alias("matches"), F.sum(F.col("side") * F.col("margin")).cast("long").alias("goal_diff"))
    return played.join(ratings, played.player_id == ratings.key).select("player_id", "matches", "goal_diff", F.col("coefficient").alias("rating"))
