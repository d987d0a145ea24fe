"""Lineup analyses: formations, positions, rotation, players and coaches.

Every job reduces staged lineups to the **current** lineup of each
(match, team) first (its greatest snapshot), decodes the two player lists
once, and explodes them into *listings* (one row per listed player) only when
it needs player-level rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions import read_int, read_long
from matchflow.plans.common import (
    current_fixtures,
    current_lineups,
    fixture_kickoffs,
    played_matches,
    player_id,
    team_matches,
)
from matchflow.sources.tables import load_table


def _lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "staged_lineups")


def _fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "staged_fixtures")


def _tag(players: Column, role: str) -> Column:
    return F.coalesce(F.transform(players, lambda p, i: F.struct(
        F.lit(role).alias("role"), i.alias("list_pos"), p["player"].alias("player"))), F.array())


def listings(staged_lineups: DataFrame, extra: Iterable[str] = (),
             role: str | None = None) -> DataFrame:
    """One row per listed player of every current lineup.

    Columns: fixture_id, team_id, role ('starter'/'substitute'), list_pos,
    player_id, player_name, player_number, player_position, plus ``extra``.
    ``role`` restricts to one list.
    """
    extra = list(extra)
    cur = current_lineups(staged_lineups, extra)
    parts = []
    if role in (None, "starter"):
        parts.append(_tag(F.col("starters"), "starter"))
    if role in (None, "substitute"):
        parts.append(_tag(F.col("bench"), "substitute"))
    both = parts[0] if len(parts) == 1 else F.concat(*parts)
    x = cur.select("fixture_id", F.col("team_id_key").alias("team_id"), *extra,
                   F.explode(both).alias("l"))
    p = F.col("l.player")
    return x.select("fixture_id", "team_id", *extra, F.col("l.role").alias("role"),
                    F.col("l.list_pos").alias("list_pos"),
                    p["id"].try_cast("int").alias("player_id"),
                    p["name"].alias("player_name"),
                    p["number"].try_cast("int").alias("player_number"),
                    p["pos"].alias("player_position"))


# --------------------------------------------------------------------------- formations

def formation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per team and formation, and how many formations each team used."""
    cur = current_lineups(_lineups(spark, data_dir), ["formation", "team_name"], decode=False)
    rows = cur.where(F.col("formation").isNotNull()).select(
        "fixture_id", F.col("team_id_key").cast("int").alias("team_id"), "team_name", "formation")
    agg = rows.groupBy("team_id", "team_name", "formation").agg(
        F.count_distinct("fixture_id").alias("matches"))
    # One row per (team, name, formation): the per-team window holds a handful of rows.
    used = F.size(F.collect_set("formation").over(Window.partitionBy("team_id")))
    return agg.withColumn("formations_used", used.cast("bigint"))


def _team_match_lineups(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    tm = team_matches(played_matches(_fixtures(spark, data_dir)), keep=["kickoff"])
    lu = current_lineups(_lineups(spark, data_dir), columns, decode=False)
    lu = lu.select("fixture_id", F.col("team_id_key").alias("team_id"), *columns)
    return tm.join(lu, ["fixture_id", "team_id"])


def formation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results per formation: team matches, outcomes, points and goals per match."""
    j = _team_match_lineups(spark, data_dir, ["formation"]).where(F.col("formation").isNotNull())
    agg = j.groupBy("formation").agg(
        F.count("*").alias("team_matches"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("goals_for").alias("_gf"), F.sum("goals_against").alias("_ga"))
    n = F.col("team_matches")
    return agg.select("formation", "team_matches", "wins", "draws", "losses",
                      ((3 * F.col("wins") + F.col("draws")) / n).alias("points_per_match"),
                      (F.col("_gf") / n).alias("goals_for_per_match"),
                      (F.col("_ga") / n).alias("goals_against_per_match"))


def formation_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each formation fares against each opposing formation."""
    p = played_matches(_fixtures(spark, data_dir))
    lu = current_lineups(_lineups(spark, data_dir), ["formation"], decode=False)
    lu = lu.select("fixture_id", F.col("team_id_key").alias("team_id"), "formation")
    home = lu.select("fixture_id", F.col("team_id").alias("home_id"), F.col("formation").alias("hf"))
    away = lu.select("fixture_id", F.col("team_id").alias("away_id"), F.col("formation").alias("af"))
    m = (p.join(home, ["fixture_id", "home_id"]).join(away, ["fixture_id", "away_id"])
          .where(F.col("hf").isNotNull() & F.col("af").isNotNull()))
    views = F.array(
        F.struct(F.col("hf").alias("formation"), F.col("af").alias("opponent_formation"),
                 F.col("goals_home").alias("gf"), F.col("goals_away").alias("ga")),
        F.struct(F.col("af").alias("formation"), F.col("hf").alias("opponent_formation"),
                 F.col("goals_away").alias("gf"), F.col("goals_home").alias("ga")))
    rows = m.select(F.inline(views))
    agg = rows.groupBy("formation", "opponent_formation").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"))
    return agg.withColumn("points_per_match",
                          (3 * F.col("wins") + F.col("draws")) / F.col("matches"))


def formation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's formation per match and whether it changed from its previous match."""
    cur = current_lineups(_lineups(spark, data_dir), ["formation"], decode=False)
    rows = (cur.where(F.col("formation").isNotNull())
               .select("fixture_id", F.col("team_id_key").alias("team_id"), "formation")
               .join(fixture_kickoffs(_fixtures(spark, data_dir)), "fixture_id")
               .where(F.col("kickoff").isNotNull()))
    w = Window.partitionBy("team_id").orderBy("kickoff", "fixture_id")
    prev = F.lag("formation").over(w)
    first = F.row_number().over(w) == 1
    return rows.select("fixture_id", "team_id", "kickoff", "formation",
                       prev.alias("previous_formation"),
                       F.when(~first, F.coalesce(F.col("formation") != prev, F.lit(True)))
                        .alias("changed"))


# --------------------------------------------------------------------------- positions and rotation

def position_share(spark: SparkSession, data_dir: str, role: str | None = None) -> DataFrame:
    """Selections per team and playing position with each position's share."""
    ls = listings(_lineups(spark, data_dir), ["team_name"], role=role)
    agg = (ls.select(F.col("team_id").cast("int").alias("team_id"), "team_name",
                     "player_position", "player_id")
             .groupBy("team_id", "team_name", "player_position")
             .agg(F.count("*").alias("selections"),
                  F.count_distinct("player_id").alias("players")))
    total = F.sum("selections").over(Window.partitionBy("team_id", "team_name"))
    return agg.withColumn("share", F.col("selections") / total)


def _starter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lineups with the distinct non-null starter ids (sorted)."""
    cur = current_lineups(_lineups(spark, data_dir))
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("starters", player_id),
                                                 lambda x: x.isNotNull())))
    return cur.select("fixture_id", F.col("team_id_key").alias("team_id"), ids.alias("ids"))


def lineup_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starters changed by each team from its previous match."""
    sets = _starter_sets(spark, data_dir).where(F.size("ids") > 0)
    rows = (sets.join(fixture_kickoffs(_fixtures(spark, data_dir)), "fixture_id")
                .where(F.col("kickoff").isNotNull()))
    w = Window.partitionBy("team_id").orderBy("kickoff", "fixture_id")
    prev = F.lag("ids").over(w)
    return rows.select("fixture_id", "team_id", "kickoff",
                       F.size("ids").cast("int").alias("starters"),
                       F.when(prev.isNotNull(), F.size(F.array_except("ids", prev)))
                        .cast("int").alias("changes"))


# --------------------------------------------------------------------------- players

def _fixture_seasons(staged_fixtures: DataFrame) -> DataFrame:
    cur = current_fixtures(staged_fixtures, ["league_id", "league_season"])
    return cur.select(F.col("fixture_id_n").alias("fixture_id"),
                      read_long("league_id").alias("league_id"),
                      read_int("league_season").alias("season"))


def player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: matches listed, starts, bench-only listings, teams, first and last season."""
    ls = listings(_lineups(spark, data_dir)).where(F.col("player_id").isNotNull())
    per_match = ls.groupBy("player_id", "fixture_id").agg(
        F.max(F.col("role") == "starter").alias("started"),
        F.collect_set("team_id").alias("teams"))
    per_match = per_match.join(_fixture_seasons(_fixtures(spark, data_dir)), "fixture_id", "left")
    return per_match.groupBy("player_id").agg(
        F.count("*").alias("matches"),
        F.count_if("started").alias("starts"),
        F.count_if(~F.col("started")).alias("bench"),
        F.size(F.array_distinct(F.flatten(F.collect_list("teams")))).cast("bigint").alias("teams"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's most recent name, number, position and team."""
    # lineups are dealt anew in pieces of bounded size, because each task sorts all players listed in its piece
    ls = (listings(_lineups(spark, data_dir)).where(F.col("player_id").isNotNull()).hint("rebalance")
          .join(fixture_kickoffs(_fixtures(spark, data_dir)), "fixture_id")
          .where(F.col("kickoff").isNotNull()))
    latest = F.struct("kickoff", "fixture_id",
                      (F.col("role") == "starter").alias("starter"),
                      (-F.col("list_pos")).alias("earlier"))
    agg = ls.groupBy("player_id").agg(
        F.max_by(F.struct("player_name", "player_number", "player_position", "team_id", "kickoff"),
                 latest).alias("r"),
        F.count("*").alias("listings"))
    return agg.select("player_id", "r.player_name", "r.player_number", "r.player_position",
                      "r.team_id", F.col("r.kickoff").alias("last_seen"), "listings")


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's spells at teams: maximal runs of consecutive listings for one team."""
    cur = current_lineups(_lineups(spark, data_dir))
    listed = F.concat(*(F.coalesce(F.transform(c, player_id), F.array().cast("array<int>")) for c in ("starters", "bench")))
    # players listed twice in a lineup are made one here, so that listings need no distinct
    ids = F.array_distinct(F.filter(listed, lambda i: i.isNotNull()))
    ls = (cur.select("fixture_id", F.col("team_id_key").alias("team_id"), ids.alias("ids"))
          .join(fixture_kickoffs(_fixtures(spark, data_dir)), "fixture_id")
          .where(F.col("kickoff").isNotNull())
          .select(F.explode_outer("ids").alias("player_id"), "fixture_id", "team_id", "kickoff")
          .where(F.col("player_id").isNotNull()))
    w = Window.partitionBy("player_id").orderBy("kickoff", "fixture_id", "team_id")
    moved = F.coalesce(F.lag("team_id").over(w) != F.col("team_id"), F.lit(True))
    spells = ls.withColumn("spell_no", F.sum(moved.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return spells.groupBy("player_id", "spell_no").agg(
        F.first("team_id").alias("team_id"),
        F.min("kickoff").alias("spell_start"),
        F.max("kickoff").alias("spell_end"),
        F.count("*").alias("matches"))


def approx_distinct_players(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct players per league season (HyperLogLog++, relative SD ``rsd``)."""
    ls = listings(_lineups(spark, data_dir)).where(F.col("player_id").isNotNull())
    j = ls.join(_fixture_seasons(_fixtures(spark, data_dir)), "fixture_id")
    return j.groupBy("league_id", "season").agg(
        F.approx_count_distinct("player_id", rsd).alias("players_estimate"))


# --------------------------------------------------------------------------- coaches

def _coached(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_lineups(_lineups(spark, data_dir), ["coach_id", "coach_name"], decode=False)
    return cur.select("fixture_id", F.col("team_id_key").alias("team_id"),
                      read_long("coach_id").alias("coach_id"), "coach_name") \
              .where(F.col("coach_id").isNotNull())


def coach_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's coaching tenures: maximal runs of lineups with one coach."""
    rows = (_coached(spark, data_dir)
            .join(fixture_kickoffs(_fixtures(spark, data_dir)), "fixture_id")
            .where(F.col("kickoff").isNotNull()))
    w = Window.partitionBy("team_id").orderBy("kickoff", "fixture_id")
    changed = F.coalesce(F.lag("coach_id").over(w) != F.col("coach_id"), F.lit(True))
    runs = rows.withColumn("tenure_no", F.sum(changed.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    names = (runs.where(F.col("coach_name").isNotNull())
                 .groupBy("team_id", "tenure_no", "coach_name").agg(F.count("*").alias("n"))
                 .groupBy("team_id", "tenure_no")
                 .agg(F.min_by("coach_name", F.struct(-F.col("n"), F.col("coach_name"))).alias("coach_name")))
    spans = runs.groupBy("team_id", "tenure_no").agg(
        F.first("coach_id").alias("coach_id"),
        F.min("kickoff").alias("first_match"),
        F.max("kickoff").alias("last_match"),
        F.count("*").alias("matches"))
    return (spans.join(names, ["team_id", "tenure_no"], "left")
                 .select("team_id", "tenure_no", "coach_id", "coach_name",
                         "first_match", "last_match", "matches"))


def _coach_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    tm = team_matches(played_matches(_fixtures(spark, data_dir)), keep=["kickoff"])
    return tm.join(_coached(spark, data_dir).drop("coach_name"), ["fixture_id", "team_id"])


def coach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coach's record per team."""
    j = _coach_team_matches(spark, data_dir)
    agg = j.groupBy("coach_id", "team_id").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"))
    return agg.withColumn("points_per_match",
                          (3 * F.col("wins") + F.col("draws")) / F.col("matches"))


def coach_change_impact(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Points per match in the ``n`` team matches before and after each coach change."""
    j = _coach_team_matches(spark, data_dir).where(F.col("kickoff").isNotNull())
    w = Window.partitionBy("team_id").orderBy("kickoff", "fixture_id")
    before = w.rowsBetween(-n, -1)
    after = w.rowsBetween(0, n - 1)
    prev = F.lag("coach_id").over(w)
    rows = j.select(
        "team_id", "fixture_id", prev.alias("old_coach_id"), F.col("coach_id").alias("new_coach_id"),
        F.count("points").over(before).cast("int").alias("matches_before"),
        F.avg("points").over(before).alias("ppm_before"),
        F.count("points").over(after).cast("int").alias("matches_after"),
        F.avg("points").over(after).alias("ppm_after"))
    return rows.where(F.col("old_coach_id").isNotNull()
                      & (F.col("old_coach_id") != F.col("new_coach_id")))


__all__ = [
    "formation_usage", "formation_results", "formation_matchups", "formation_changes",
    "position_share", "lineup_rotation", "player_appearances", "player_dimension",
    "player_team_history", "approx_distinct_players", "coach_tenures", "coach_records",
    "coach_change_impact",
]
