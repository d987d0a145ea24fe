"""Players missing from their team's lineups, and how the team did without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions import read_int, read_kickoff, read_long
from matchflow.plans.common import current_fixtures, current_lineups, points
from matchflow.sources.tables import load_table


def listed_players(staged_lineups: DataFrame) -> DataFrame:
    """Current lineups that list a player: fixture_id, team_id and ``players``, the distinct ids of both lists."""
    both = F.concat(*(F.coalesce(F.transform(c, lambda p: p["player"]["id"]), F.array().cast("array<string>")) for c in ("starters", "bench")))
    ids = F.array_distinct(F.filter(F.transform(both, read_int), lambda i: i.isNotNull()))
    return (current_lineups(staged_lineups).select("fixture_id", F.col("team_id_key").alias("team_id"), ids.alias("players"))
            .where(F.size("players") > 0))


def player_absences_of(staged_fixtures: DataFrame, staged_lineups: DataFrame) -> DataFrame:
    """Unbroken runs of a team's lineups in a season without a player whom lineups before and after it list.

    Every lineup carries its number in the season, the team's points up to it and the matches next to it. So a run is
    described by the two lineups around it, and the missed matches are never listed one by one.
    """
    home, away = read_int("goals_home"), read_int("goals_away")
    won = (F.when(F.col("team_id") == read_long("teams_home_id"), points(home, away))
           .when(F.col("team_id") == read_long("teams_away_id"), points(away, home)))
    counts = (F.col("fixture_status_short") == "FT") & home.isNotNull() & away.isNotNull()
    matches = current_fixtures(staged_fixtures, ["fixture_date", "league_season", "fixture_status_short", "goals_home", "goals_away",
                                                 "teams_home_id", "teams_away_id"]).withColumnRenamed("fixture_id_n", "fixture_id")
    lineups = (listed_players(staged_lineups).join(matches, "fixture_id")
               .select("fixture_id", "team_id", "players", read_int("league_season").alias("season"), read_kickoff("fixture_date").alias("kickoff"),
                       F.coalesce(F.when(counts, won), F.lit(0)).cast("long").alias("points"))
               .where("season IS NOT NULL AND kickoff IS NOT NULL"))
    in_season = Window.partitionBy("team_id", "season").orderBy("kickoff", "fixture_id")
    placed = lineups.select(
        "team_id", "season", "players", "points", F.row_number().over(in_season).alias("number"),
        F.sum("points").over(in_season.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lag("kickoff").over(in_season).alias("kickoff_before"),
        F.lead(F.struct("fixture_id", "kickoff")).over(in_season).alias("after"))
    last = F.lag(F.struct("number", "total", "after")).over(Window.partitionBy("player_id", "team_id", "season").orderBy("number"))
    return (placed.withColumn("player_id", F.explode("players")).drop("players").withColumn("last", last)
            .where(F.col("number") - F.col("last.number") > 1)
            .select("player_id", "team_id", "season", F.col("last.after.fixture_id").alias("first_missed"),
                    F.col("last.after.kickoff").alias("absent_from"), F.col("kickoff_before").alias("absent_to"),
                    (F.col("number") - F.col("last.number") - 1).cast("long").alias("missed"),
                    (F.col("total") - F.col("points") - F.col("last.total")).alias("points")))


def player_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absences of every player within a season, and the points that the team won meanwhile."""
    return player_absences_of(load_table(spark, data_dir, "staged_fixtures"), load_table(spark, data_dir, "staged_lineups"))
