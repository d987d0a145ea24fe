"""Weekly volumes of the staged tables, and teams' pace against their previous season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions import read_int, read_long
from matchflow.plans.common import current_fixtures, team_matches
from matchflow.plans.feeds import current_matches
from matchflow.sources.tables import STAGED_TABLES, load_table


def volume_trend_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and matches per staged table and week, without gaps between the first and the last snapshot of any table.

    ``lacking`` counts the matches that the week's extract lists as played and for which the table has no row from
    that or an earlier week; it is null for the table of matches itself. ``tables`` maps table names to their rows.
    """
    ids = {name: df.select("snapshot", read_long("fixture_id" if name == "staged_fixtures" else "fixture").alias("match"),
                           *(["fixture_status_short"] if name == "staged_fixtures" else [])) for name, df in tables.items()}
    counts = None
    for name, df in ids.items():
        part = df.groupBy("snapshot").agg(F.count("*").alias("rows"), F.count_distinct("match").alias("matches")).withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    played = ids["staged_fixtures"].where("fixture_status_short = 'FT' AND match IS NOT NULL").select("snapshot", "match").distinct()
    lacking = None
    for name, df in ids.items():
        if name != "staged_fixtures":
            first = df.groupBy("match").agg(F.min("snapshot").alias("first"))
            part = (played.join(first, "match", "left").groupBy("snapshot")
                    .agg(F.count_if(F.col("first").isNull() | (F.col("first") > F.col("snapshot"))).alias("lacking")).withColumn("table_name", F.lit(name)))
            lacking = part if lacking is None else lacking.unionByName(part)
    weeks = (counts.agg(F.expr("sequence(min(to_date(snapshot)), max(to_date(snapshot)), INTERVAL 7 DAYS)").alias("weeks"))
             .select(F.explode("weeks").alias("week"))
             .select(F.col("week").cast("string").alias("snapshot"), F.explode(F.array(*map(F.lit, tables))).alias("table_name")))
    before = F.lag("rows").over(Window.partitionBy("table_name").orderBy("snapshot"))
    return (weeks.join(counts, ["table_name", "snapshot"], "left").join(lacking, ["table_name", "snapshot"], "left")
            .select("table_name", "snapshot", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "matches")),
                    F.when(F.col("table_name") != "staged_fixtures", F.coalesce("lacking", F.lit(0))).alias("lacking"))
            .select("table_name", "snapshot", "rows", "matches", before.alias("previous_rows"), "lacking"))


def snapshot_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows staged per table and week, to spot missing or partial extracts."""
    return volume_trend_of({name: load_table(spark, data_dir, name) for name in STAGED_TABLES})


def known_matches(staged_fixtures: DataFrame, fixture_feed: DataFrame) -> DataFrame:
    """Every match once, from the landed feed if it is there, else from the staged history; columns of
    :func:`matchflow.plans.feeds.current_matches`."""
    landed = current_matches(fixture_feed)
    goals = read_int("goals_home"), read_int("goals_away")
    names = ["league_id", "league_season", "fixture_timestamp", "teams_home_id", "teams_away_id", "goals_home", "goals_away", "fixture_status_short"]
    staged = current_fixtures(staged_fixtures, names).select(
        F.col("fixture_id_n").alias("fixture_id"), read_long("league_id").alias("league_id"), read_int("league_season").alias("season"),
        read_long("fixture_timestamp").alias("timestamp"), read_long("teams_home_id").alias("home_id"), read_long("teams_away_id").alias("away_id"),
        goals[0].alias("goals_home"), goals[1].alias("goals_away"),
        F.coalesce((F.col("fixture_status_short") == "FT") & goals[0].isNotNull() & goals[1].isNotNull(), F.lit(False)).alias("played"))
    return landed.unionByName(staged.join(landed.select("fixture_id"), "fixture_id", "left_anti"))


def season_pace_of(matches: DataFrame) -> DataFrame:
    """Each team's record in its league's current season beside that of as many matches one season earlier."""
    team = ["league_id", "team_id"]
    rows = (team_matches(matches.where("played"), keep=["league_id", "season", "timestamp"])
            .withColumn("number", F.row_number().over(Window.partitionBy(*team, "season").orderBy("timestamp", "fixture_id"))))
    seasons = rows.groupBy("league_id").agg(F.max("season").alias("current"))

    def record(prefix: str) -> list:
        return [F.count("*").alias(f"{prefix}played"), F.sum("points").cast("long").alias(f"{prefix}points"),
                F.sum(F.col("goals_for") - F.col("goals_against")).cast("long").alias(f"{prefix}goal_diff")]

    recent = rows.join(seasons, "league_id").where("season >= current - 1")
    now = recent.where("season = current").groupBy(*team, "season").agg(*record(""))
    earlier = (recent.where("season = current - 1").select(*team, "number", "points", "goals_for", "goals_against")
               .join(now.select(*team, "played"), team).where("number <= played").groupBy(*team).agg(*record("previous_")))
    return (now.join(earlier, team, "left")
            .select(*team, "season", "played", "points", "goal_diff", F.coalesce("previous_played", F.lit(0)).alias("previous_played"),
                    "previous_points", "previous_goal_diff"))


def season_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every team's current season with its previous one after the same number of matches."""
    return season_pace_of(known_matches(load_table(spark, data_dir, "staged_fixtures"), load_table(spark, data_dir, "fixture_feed")))
