"""Shared building blocks of the football jobs.

Staged extracts hold one row per record *per weekly snapshot*, so almost every
analysis first reduces a table to its **current rows**: for each key, the row
of the greatest snapshot. That reduction is a ``max_by`` aggregate over only
the columns a job needs, so the Parquet scan reads those columns alone and
Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions import decode_literal, read_int, read_kickoff, read_long
from matchflow.operators.relational import latest_rows

# Declared shapes of the nested text cells of staged extracts.
STAT_ENTRIES = "array<struct<type:string,value:string>>"
PLAYER_LIST = ("array<struct<player:struct<id:string,name:string,number:string,"
               "pos:string,grid:string>>>")


def current_fixtures(staged_fixtures: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per match (``fixture_id`` as BIGINT) from its greatest snapshot."""
    cols = [c for c in dict.fromkeys(list(columns) + ["snapshot"])]
    df = staged_fixtures.select(read_long("fixture_id").alias("_fid"), *cols)
    out = latest_rows(df, ["_fid"], "snapshot", cols)
    return out.withColumnRenamed("_fid", "fixture_id_n")


def played_matches(staged_fixtures: DataFrame, extra: Iterable[str] = (),
                   require_kickoff: bool = False) -> DataFrame:
    """Played matches from current rows: status 'FT' and both goals readable.

    Columns: fixture_id, league_id, season, kickoff, home_id, away_id,
    goals_home, goals_away, plus the raw ``extra`` columns.
    """
    base = ["fixture_status_short", "goals_home", "goals_away", "league_id",
            "league_season", "teams_home_id", "teams_away_id", "fixture_date"]
    extra = [c for c in extra if c not in base]
    cur = current_fixtures(staged_fixtures, base + extra)
    gh, ga = read_int("goals_home"), read_int("goals_away")
    out = (cur.where((F.col("fixture_status_short") == "FT") & gh.isNotNull() & ga.isNotNull())
              .select(F.col("fixture_id_n").alias("fixture_id"),
                      read_long("league_id").alias("league_id"),
                      read_int("league_season").alias("season"),
                      read_kickoff("fixture_date").alias("kickoff"),
                      read_long("teams_home_id").alias("home_id"),
                      read_long("teams_away_id").alias("away_id"),
                      gh.alias("goals_home"), ga.alias("goals_away"),
                      *extra))
    if require_kickoff:
        out = out.where(F.col("kickoff").isNotNull())
    return out


def points(goals_for: Column, goals_against: Column) -> Column:
    return (F.when(goals_for > goals_against, 3)
             .when(goals_for == goals_against, 1).otherwise(0))


def result_letter(goals_for: Column, goals_against: Column) -> Column:
    return (F.when(goals_for > goals_against, "W")
             .when(goals_for == goals_against, "D").otherwise("L"))


def team_matches(played: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Two rows per played match, one per side, from a single pass (no union):
    fixture_id, side, team_id, opponent_id, goals_for, goals_against, points,
    result ('W'/'D'/'L') plus ``keep`` columns of the match."""
    keep = list(keep)
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_id").alias("team_id"),
                 F.col("away_id").alias("opponent_id"),
                 F.col("goals_home").alias("goals_for"), F.col("goals_away").alias("goals_against")),
        F.struct(F.lit("away").alias("side"), F.col("away_id").alias("team_id"),
                 F.col("home_id").alias("opponent_id"),
                 F.col("goals_away").alias("goals_for"), F.col("goals_home").alias("goals_against")),
    )
    out = played.select("fixture_id", *keep, F.inline(sides))
    return out.select(
        "*",
        points(F.col("goals_for"), F.col("goals_against")).alias("points"),
        result_letter(F.col("goals_for"), F.col("goals_against")).alias("result"),
    )


def current_team_rows(staged: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per (fixture, team_id) of a staged statistics or lineups table,
    from its greatest snapshot. Keys are read as numbers: fixture_id, team_id."""
    cols = [c for c in dict.fromkeys(list(columns) + ["snapshot"])]
    df = staged.select(read_long("fixture").alias("fixture_id"),
                       read_long("team_id").alias("team_id_n"), *cols)
    return latest_rows(df, ["fixture_id", "team_id_n"], "snapshot", cols)


def current_statistics(staged_statistics: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Current statistics per (fixture_id, team_id) with the decoded ``entries`` list."""
    cur = current_team_rows(staged_statistics, ["statistics", *columns])
    return (cur.withColumn("entries", decode_literal("statistics", STAT_ENTRIES))
               .drop("statistics")
               .withColumnRenamed("team_id_n", "team_id_key"))


def first_entry_value(entries: Column, stat_type: str) -> Column:
    """Value text of the first entry typed exactly ``stat_type`` (NULL if none)."""
    hit = F.filter(entries, lambda e: e["type"] == F.lit(stat_type))
    return F.get(hit, 0)["value"]


def first_entries(entries: Column) -> Column:
    """Entries with a non-null type that are the first of their type in the list."""
    return F.filter(entries, lambda e, i: _first_of_type(entries, e, i))


def _first_of_type(entries: Column, e: Column, i: Column) -> Column:
    earlier = F.slice(entries, F.lit(1), i)
    return e["type"].isNotNull() & ~F.exists(earlier, lambda p: p["type"] == e["type"])


def current_lineups(staged_lineups: DataFrame, columns: Iterable[str] = (),
                    decode: bool = True) -> DataFrame:
    """Current lineup per (fixture_id, team_id) with decoded ``starters`` and
    ``bench`` player lists (NULL when undecodable)."""
    cur = current_team_rows(staged_lineups, ["start_xi", "substitutes", *columns])
    if decode:
        cur = (cur.withColumn("starters", decode_literal("start_xi", PLAYER_LIST))
                  .withColumn("bench", decode_literal("substitutes", PLAYER_LIST)))
    return cur.withColumnRenamed("team_id_n", "team_id_key")


def player_id(p: Column) -> Column:
    return p["player"]["id"].try_cast("int")


def fixture_kickoffs(staged_fixtures: DataFrame) -> DataFrame:
    """fixture_id -> kickoff of its current row (UTC instant; NULL if unreadable)."""
    cur = current_fixtures(staged_fixtures, ["fixture_date"])
    return cur.select(F.col("fixture_id_n").alias("fixture_id"),
                      read_kickoff("fixture_date").alias("kickoff"))
