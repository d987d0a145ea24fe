"""Landed API responses: validation, staging, direct loads and monitoring.

The three feeds land as tables of responses, one row per response: matches
per league and season, statistics per match and lineups per match. A response
is valid when its status is 200 (NULL counts as 200) and both parameters and
response are present; an empty list is valid and adds nothing.

The legacy extraction fetched details one match at a time; here the detail
responses are already landed, so "fetch details for the listed matches"
becomes a semi join of detail responses against the listed match ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions import read_kickoff, trim_ws
from matchflow.operators.nested import normalize_records
from matchflow.operators.relational import latest_rows, ordered_keys, reject_reason, valid_response
from matchflow.plans.tables import (
    FIXTURES_SCHEMA,
    LINEUPS_SCHEMA,
    STATISTICS_SCHEMA,
    _warehouse,
)
from matchflow.sources.staging import write_staged_csv
from matchflow.sources.tables import load_table, run_dir
from matchflow.sources.warehouse import WarehouseTable

FEEDS = (("fixture", "fixture_feed"), ("statistic", "statistic_feed"), ("lineup", "lineup_feed"))


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def latest_snapshot(fixture_feed: DataFrame) -> Column:
    """The greatest snapshot of the match feed, as a scalar subquery."""
    return fixture_feed.select(F.max("snapshot")).scalar()


def _of_snapshot(df: DataFrame, snapshot: str | None, fixture_feed: DataFrame) -> DataFrame:
    s = F.lit(snapshot) if snapshot is not None else latest_snapshot(fixture_feed)
    return df.where(F.col("snapshot") == s)


def match_items(fixture_feed: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Items of every valid match response of the snapshot (repeats kept),
    with the response's request_id and landed_at."""
    valid = _of_snapshot(fixture_feed, snapshot, fixture_feed).where(valid_response())
    return valid.select("request_id", "landed_at", F.explode("response").alias("item"))


def current_matches(fixture_feed: DataFrame) -> DataFrame:
    """The last landed state of every match in valid responses: fixture_id, league_id, season, timestamp, home_id,
    away_id, goals_home, goals_away and ``played`` (status 'FT' with both goals)."""
    i = F.col("item")
    goals = i["goals"]["home"], i["goals"]["away"]
    states = (fixture_feed.where(valid_response()).select("landed_at", "request_id", F.explode("response").alias("item"))
              .select(i["fixture"]["id"].alias("fixture_id"), F.struct("landed_at", "request_id").alias("landed"),
                      i["league"]["id"].alias("league_id"), i["league"]["season"].alias("season"), i["fixture"]["timestamp"].alias("timestamp"),
                      i["teams"]["home"]["id"].alias("home_id"), i["teams"]["away"]["id"].alias("away_id"),
                      goals[0].alias("goals_home"), goals[1].alias("goals_away"),
                      F.coalesce((i["fixture"]["status"]["short"] == "FT") & goals[0].isNotNull() & goals[1].isNotNull(), F.lit(False)).alias("played")))
    return latest_rows(states, ["fixture_id"], "landed", [c for c in states.columns if c not in ("fixture_id", "landed")])


def _listed_ids(items: DataFrame) -> DataFrame:
    return (items.select(F.col("item.fixture.id").alias("fixture_id"))
                 .where(F.col("fixture_id").isNotNull()).distinct())


def detail_items(detail_feed: DataFrame, listed: DataFrame, snapshot: str | None,
                 fixture_feed: DataFrame) -> DataFrame:
    """Items of valid detail responses of the snapshot whose parameters.fixture
    is one of the listed match ids (as text); each item carries that id."""
    valid = _of_snapshot(detail_feed, snapshot, fixture_feed).where(valid_response())
    keys = listed.select(F.col("fixture_id").cast("string").alias("_k"))
    kept = valid.join(keys, F.col("parameters.fixture") == F.col("_k"), "left_semi")
    return kept.select(F.col("parameters.fixture").alias("fixture"),
                       F.explode("response").alias("item"))


# --------------------------------------------------------------------------- quarantine

def rejects_of(feed: DataFrame, feed_name: str) -> DataFrame:
    return (feed.select(F.lit(feed_name).alias("feed"), "request_id", "snapshot", "landed_at",
                        "status", reject_reason().alias("reason"))
                .where(F.col("reason").isNotNull()))


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response of the three feeds that fails validation, with the reason."""
    parts = [rejects_of(_feed(spark, data_dir, t), f) for f, t in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --------------------------------------------------------------------------- fetch list

def detail_fetch_list(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Distinct listed match ids of a snapshot, numbered 1, 2, ... ascending."""
    ff = _feed(spark, data_dir, "fixture_feed")
    ids = _listed_ids(match_items(ff, snapshot))
    return ordered_keys(ids, "fixture_id").select("fixture_id", F.col("position").cast("int").alias("position"))


# --------------------------------------------------------------------------- staging

def _json_text(c: Column) -> Column:
    return F.to_json(c, {"ignoreNullFields": "false"})


def staged_matches(items: DataFrame) -> DataFrame:
    """Match items flattened to one column per nested field, named by path with '_'."""
    return normalize_records(items.select("item.*"))


def staged_statistics_rows(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    i = F.col("item")
    return items.select(*keep, "fixture", i["team"]["id"].alias("team_id"),
                        i["team"]["name"].alias("team_name"), i["team"]["logo"].alias("team_logo"),
                        _json_text(i["statistics"]).alias("statistics"))


def staged_lineup_rows(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    i = F.col("item")
    return items.select(*keep, i["formation"].alias("formation"),
                        _json_text(i["startXI"]).alias("start_xi"),
                        _json_text(i["substitutes"]).alias("substitutes"),
                        "fixture",
                        i["team"]["id"].alias("team_id"), i["team"]["name"].alias("team_name"),
                        i["team"]["logo"].alias("team_logo"),
                        i["coach"]["id"].alias("coach_id"), i["coach"]["name"].alias("coach_name"),
                        i["coach"]["photo"].alias("coach_photo"))


def stage_feeds(spark: SparkSession, data_dir: str, snapshot: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Stage one snapshot of landed feeds as three CSV extracts plus a rejects report.

    Fails before writing anything when the snapshot has no valid match
    response. Each extract replaces the previous one. Returns the staged
    match rows.
    """
    ff = _feed(spark, data_dir, "fixture_feed")
    sf = _feed(spark, data_dir, "statistic_feed")
    lf = _feed(spark, data_dir, "lineup_feed")
    snap = _of_snapshot(ff, snapshot, ff)
    if snap.where(valid_response()).isEmpty():
        raise ValueError("no valid match response for the snapshot; nothing staged")
    out = (out_dir or run_dir(spark, "staged")).rstrip("/")
    items = match_items(ff, snapshot)
    matches = staged_matches(items)
    listed = _listed_ids(items)
    write_staged_csv(matches, f"{out}/fixtures")
    write_staged_csv(staged_statistics_rows(detail_items(sf, listed, snapshot, ff)), f"{out}/fixture_statistics")
    write_staged_csv(staged_lineup_rows(detail_items(lf, listed, snapshot, ff)), f"{out}/fixture_lineups")
    rejects = [rejects_of(_of_snapshot(t, snapshot, ff), f) for f, t in
               (("fixture", ff), ("statistic", sf), ("lineup", lf))]
    write_staged_csv(rejects[0].unionByName(rejects[1]).unionByName(rejects[2]), f"{out}/rejects")
    return matches


# --------------------------------------------------------------------------- direct load

def _int_text(c: Column) -> Column:
    return c.cast("bigint").cast("string")


def feed_fixture_rows(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Match items as fixtures table rows (ids and goals as decimal text)."""
    f, t, g = F.col("item.fixture"), F.col("item.teams"), F.col("item.goals")
    return items.select(*keep,
        _int_text(f["id"]).alias("fixture_id"),
        read_kickoff(f["date"]).alias("fixture_date"),
        _int_text(f["venue"]["id"]).alias("fixture_venue_id"),
        f["venue"]["name"].alias("fixture_venue_name"),
        f["venue"]["city"].alias("fixture_venue_city"),
        _int_text(g["home"]).alias("goals_home"), _int_text(g["away"]).alias("goals_away"),
        _int_text(t["home"]["id"]).alias("home_team_id"), t["home"]["name"].alias("home_team_name"),
        _int_text(t["away"]["id"]).alias("away_team_id"), t["away"]["name"].alias("away_team_name"))


def feed_statistics_rows(items: DataFrame, limit: int | None = 8,
                         keep: Sequence[str] = ()) -> DataFrame:
    entries = F.col("item.statistics")
    if limit is not None:
        entries = F.slice(entries, 1, limit)
    kept = F.filter(entries, lambda e: e["type"].isNotNull())
    return items.select("fixture", F.col("item.team.name").alias("team_name"), *keep,
                        F.inline(F.transform(kept, lambda e: F.struct(
                            e["type"].alias("stat_type"), e["value"].alias("stat_value")))))


def feed_lineup_rows(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    i = F.col("item")

    def tag(players: Column, role: str) -> Column:
        return F.coalesce(F.transform(players, lambda p: F.struct(
            F.lit(role).alias("role"), p["player"].alias("p"))), F.array())

    x = items.select(
        trim_ws("fixture").try_cast("decimal(38,9)").try_cast("int").alias("match_id"),
        i["formation"].alias("formation"),
        i["team"]["id"].try_cast("int").alias("team_id"), i["team"]["name"].alias("team_name"),
        i["team"]["logo"].alias("team_logo"),
        i["coach"]["id"].try_cast("int").alias("coach_id"), i["coach"]["name"].alias("coach_name"),
        i["coach"]["photo"].alias("coach_photo"),
        *keep,
        F.explode(F.concat(tag(i["startXI"], "starter"), tag(i["substitutes"], "substitute"))).alias("e"))
    p = F.col("e.p")
    return x.select("match_id", "formation", p["id"].try_cast("int").alias("player_id"),
                    p["name"].alias("player_name"), p["number"].try_cast("int").alias("player_number"),
                    p["pos"].alias("player_position"), F.col("e.role").alias("role"),
                    "team_id", "team_name", "team_logo", "coach_id", "coach_name", "coach_photo", *keep)


def feeds_to_tables(spark: SparkSession, data_dir: str, snapshot: str | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Load one snapshot of landed feeds straight into the three warehouse tables.

    Fixtures and statistics are appended, lineups replaced; each table is
    created first if absent; rejects are written beside them. Fails before
    writing anything when the snapshot has no valid match response. Returns the
    fixtures rows of the snapshot.
    """
    ff = _feed(spark, data_dir, "fixture_feed")
    sf = _feed(spark, data_dir, "statistic_feed")
    lf = _feed(spark, data_dir, "lineup_feed")
    if _of_snapshot(ff, snapshot, ff).where(valid_response()).isEmpty():
        raise ValueError("no valid match response for the snapshot; no table changed")
    items = match_items(ff, snapshot)
    listed = _listed_ids(items)
    wh = _warehouse(spark, warehouse)
    fixtures = feed_fixture_rows(items)
    WarehouseTable(spark, f"{wh}/fixtures", FIXTURES_SCHEMA).append(fixtures)
    WarehouseTable(spark, f"{wh}/statistics", STATISTICS_SCHEMA).append(
        feed_statistics_rows(detail_items(sf, listed, snapshot, ff)))
    WarehouseTable(spark, f"{wh}/lineups", LINEUPS_SCHEMA).replace(
        feed_lineup_rows(detail_items(lf, listed, snapshot, ff)))
    rejects = [rejects_of(_of_snapshot(t, snapshot, ff), f) for f, t in
               (("fixture", ff), ("statistic", sf), ("lineup", lf))]
    (rejects[0].unionByName(rejects[1]).unionByName(rejects[2])
     .write.mode("append").parquet(f"{wh}/rejects"))
    return WarehouseTable(spark, f"{wh}/fixtures", FIXTURES_SCHEMA).conform(fixtures)


# --------------------------------------------------------------------------- monitoring

def _monitor_rows(feed: DataFrame, name: str) -> DataFrame:
    status = F.col("status")
    ok = F.coalesce(status, F.lit(200)) == 200
    valid = valid_response()
    late_from = (F.unix_date(F.to_date("snapshot")) + 7).cast("bigint") * F.lit(86_400_000_000)
    return feed.select(
        F.lit(name).alias("feed"), "snapshot",
        (status == 429).alias("rate_limited"),
        (status.isNotNull() & (status != 200) & (status != 429)).alias("failed"),
        valid.alias("valid"),
        (ok & ~valid).alias("no_body"),
        (valid & (F.size("response") == 0)).alias("empty"),
        F.when(valid, F.size("response")).alias("items"),
        F.when(valid, F.to_json("parameters")).alias("params"),
        (F.unix_micros("landed_at") >= late_from).alias("late"))


def feed_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and snapshot: responses, rate limits, failures, valid and empty
    bodies, items, repeated and late deliveries."""
    rows = None
    for f, t in FEEDS:
        r = _monitor_rows(_feed(spark, data_dir, t), f)
        rows = r if rows is None else rows.unionByName(r)
    return rows.groupBy("feed", "snapshot").agg(
        F.count("*").alias("responses"),
        F.count_if("rate_limited").alias("rate_limited"),
        F.count_if("failed").alias("failed"),
        F.count_if("valid").alias("valid"),
        F.count_if("no_body").alias("no_body"),
        F.count_if("empty").alias("empty"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        (F.count_if("valid") - F.count_distinct("params")).alias("repeated"),
        F.count_if(F.coalesce("late", F.lit(False))).alias("late"))


def missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played matches of the landed match feed that still lack landed statistics
    or lineups (any snapshot), so their details can be requested again."""
    ff = _feed(spark, data_dir, "fixture_feed").where(valid_response())
    items = ff.select("request_id", "landed_at", F.explode("response").alias("item"))
    items = items.select(F.col("item.fixture.id").alias("fixture_id"),
                         F.struct("landed_at", "request_id").alias("_order"),
                         F.col("item.fixture.status.short").alias("status"),
                         F.col("item.league.id").alias("league_id"),
                         F.col("item.fixture.date").alias("date"))
    state = latest_rows(items, ["fixture_id"], "_order", ["status", "league_id", "date"])
    played = state.where(F.col("status") == "FT")

    def present(feed_table: str) -> DataFrame:
        d = _feed(spark, data_dir, feed_table).where(valid_response() & (F.size("response") > 0))
        return d.select(trim_ws("parameters.fixture").alias("_k")).distinct()

    key = F.col("fixture_id").cast("string")
    st, lu = present("statistic_feed"), present("lineup_feed")
    j = (played.join(st.withColumn("_st", F.lit(True)), key == st["_k"], "left").drop("_k")
               .join(lu.withColumn("_lu", F.lit(True)), key == lu["_k"], "left").drop("_k"))
    return (j.select("fixture_id", "league_id", read_kickoff("date").alias("kickoff"),
                     F.col("_st").isNull().alias("missing_statistics"),
                     F.col("_lu").isNull().alias("missing_lineups"))
             .where(F.col("missing_statistics") | F.col("missing_lineups")))


# --------------------------------------------------------------------------- DuckDB SQL
# DuckDB SQL over the landed feeds (views of the same names), used by the tests.

RESPONSE_REJECTS_SQL = """
WITH r AS (
  SELECT 'fixture' AS feed, request_id, snapshot, landed_at, status,
         parameters IS NULL AS no_parameters, response IS NULL AS no_response FROM fixture_feed
  UNION ALL
  SELECT 'statistic', request_id, snapshot, landed_at, status,
         parameters IS NULL, response IS NULL FROM statistic_feed
  UNION ALL
  SELECT 'lineup', request_id, snapshot, landed_at, status,
         parameters IS NULL, response IS NULL FROM lineup_feed)
SELECT feed, request_id, snapshot, timezone('UTC', landed_at) AS landed_at, status,
       CASE WHEN coalesce(status, 200) <> 200 THEN 'status'
            WHEN no_parameters THEN 'no_parameters' ELSE 'no_response' END AS reason
FROM r
WHERE coalesce(status, 200) <> 200 OR no_parameters OR no_response
"""

DETAIL_FETCH_LIST_SQL = """
WITH ids AS (
  SELECT DISTINCT i.item.fixture.id AS fixture_id
  FROM (SELECT unnest(response) AS item FROM fixture_feed
        WHERE snapshot = (SELECT max(snapshot) FROM fixture_feed)
          AND coalesce(status, 200) = 200 AND parameters IS NOT NULL AND response IS NOT NULL) i
  WHERE i.item.fixture.id IS NOT NULL)
SELECT fixture_id, CAST(row_number() OVER (ORDER BY fixture_id) AS INTEGER) AS position FROM ids
"""


__all__ = ["response_rejects", "detail_fetch_list", "stage_feeds", "feeds_to_tables",
           "feed_monitoring", "missing_details"]
