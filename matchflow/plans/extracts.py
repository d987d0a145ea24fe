"""Weekly extracts from raw API responses: JSON files -> staged CSV -> tables that SQL finds by name.

The responses of all weeks given are processed together, each week in its own partition of the staged files and
of the growing tables. A week that is processed again replaces its own rows, so a stopped run is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.relational import reject_reason, resolve_key, valid_response
from matchflow.plans.feeds import staged_lineup_rows, staged_matches, staged_statistics_rows
from matchflow.plans.tables import (
    FIXTURES_SCHEMA,
    LINEUPS_SCHEMA,
    STATISTICS_SCHEMA,
    fixtures_rows,
    lineups_rows,
    statistics_rows,
)
from matchflow.sources.staging import read_partitioned_csv, write_staged_csv
from matchflow.sources.warehouse import WarehouseTable

_TEAM = "team STRUCT<id: BIGINT, name: STRING, logo: STRING>"
_SIDE = "STRUCT<id: BIGINT, name: STRING, logo: STRING, winner: BOOLEAN>"
_GOALS = "STRUCT<home: INT, away: INT>"
_SLOTS = "ARRAY<STRUCT<player: STRUCT<id: INT, name: STRING, number: INT, pos: STRING, grid: STRING>>>"

#: Request parameters and list items of the three kinds of responses.
RESPONSES = {
    "fixture": ("league: STRING, season: STRING", f"""
        fixture STRUCT<id: BIGINT, referee: STRING, timezone: STRING, date: STRING, timestamp: BIGINT,
            venue: STRUCT<id: BIGINT, name: STRING, city: STRING>, status: STRUCT<long: STRING, short: STRING>>,
        league STRUCT<id: BIGINT, name: STRING, country: STRING, season: INT, round: STRING>,
        teams STRUCT<home: {_SIDE}, away: {_SIDE}>, goals {_GOALS}, score STRUCT<halftime: {_GOALS}>"""),
    "statistic": ("fixture: STRING", f"{_TEAM}, statistics ARRAY<STRUCT<type: STRING, value: STRING>>"),
    "lineup": ("fixture: STRING", f"""{_TEAM}, coach STRUCT<id: BIGINT, name: STRING, photo: STRING>,
        formation STRING, startXI {_SLOTS}, substitutes {_SLOTS}"""),
}

#: Columns of the staged detail files, all text.
STATISTIC_FILE = "fixture STRING, team_id STRING, team_name STRING, team_logo STRING, statistics STRING"
LINEUP_FILE = ("formation STRING, start_xi STRING, substitutes STRING, fixture STRING, team_id STRING, team_name STRING, "
               "team_logo STRING, coach_id STRING, coach_name STRING, coach_photo STRING")


def read_responses(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Responses of one kind from files with one JSON document per line; ``unreadable`` holds a line that is not one."""
    parameters, item = RESPONSES[kind]
    return (spark.read
            .schema("request_id BIGINT, snapshot STRING, landed_at TIMESTAMP, status INT, "
                    f"parameters STRUCT<{parameters}>, errors ARRAY<STRING>, response ARRAY<STRUCT<{item}>>, unreadable STRING")
            .option("columnNameOfCorruptRecord", "unreadable").json(path))


def rejected(responses: DataFrame, kind: str) -> DataFrame:
    reason = F.when(F.col("unreadable").isNotNull(), "unreadable").otherwise(reject_reason())
    return (responses.select("snapshot", F.lit(kind).alias("feed"), "request_id", "landed_at", "status", reason.alias("reason"), "unreadable")
            .where("reason IS NOT NULL"))


def items_of(responses: DataFrame, *keep) -> DataFrame:
    """Every item of the valid responses."""
    return (responses.where(valid_response() & F.col("unreadable").isNull())
            .select("snapshot", *keep, F.explode("response").alias("item")))


def stage_responses(spark: SparkSession, responses_dir: str, staged_dir: str) -> bool:
    """Stage the responses in ``responses_dir`` (folders fixture, statistic, lineup) as CSV files by snapshot.

    Writes matches, the statistics and lineups of the matches that the same snapshot lists, and rejected responses
    with the reason. False if no snapshot lists a match; only rejects are written then.
    """
    read = {kind: read_responses(spark, f"{responses_dir}/{kind}", kind) for kind in RESPONSES}
    rejects = [rejected(df, kind) for kind, df in read.items()]
    write_staged_csv(rejects[0].unionByName(rejects[1]).unionByName(rejects[2]), f"{staged_dir}/rejects", ("snapshot",))
    matches = items_of(read["fixture"])
    if matches.isEmpty():
        return False
    write_staged_csv(staged_matches(matches.select(F.struct("item.*", "snapshot").alias("item"))), f"{staged_dir}/matches", ("snapshot",))
    staged = read_partitioned_csv(spark, f"{staged_dir}/matches")
    listed = staged.select("snapshot", F.col(resolve_key(staged, ("fixture_id", "fixture"))).alias("fixture")).distinct()
    for kind, rule in (("statistic", staged_statistics_rows), ("lineup", staged_lineup_rows)):
        details = items_of(read[kind], F.col("parameters.fixture").alias("fixture")).join(listed, ["snapshot", "fixture"], "left_semi")
        write_staged_csv(rule(details, keep=["snapshot"]), f"{staged_dir}/{kind}s", ("snapshot",))
    return True


def load_staged(spark: SparkSession, staged_dir: str, warehouse: str, database: str) -> None:
    """Load staged CSV files into ``fixtures`` and ``statistics``, which hold every snapshot, and ``lineups``, which
    holds the last one, and register the three in ``database``."""
    matches = read_partitioned_csv(spark, f"{staged_dir}/matches")
    statistics = read_partitioned_csv(spark, f"{staged_dir}/statistics", STATISTIC_FILE + ", snapshot STRING")
    lineups = read_partitioned_csv(spark, f"{staged_dir}/lineups", LINEUP_FILE + ", snapshot STRING")
    last = matches.agg(F.max("snapshot")).first()[0]
    tables = {name: WarehouseTable(spark, f"{warehouse}/{name}", schema, parts) for name, schema, parts in (
        ("fixtures", FIXTURES_SCHEMA + ", snapshot STRING", ("snapshot",)),
        ("statistics", STATISTICS_SCHEMA + ", snapshot STRING", ("snapshot",)),
        ("lineups", LINEUPS_SCHEMA, ()))}
    tables["fixtures"].replace_partitions(fixtures_rows(matches, keep=["snapshot"]))
    tables["statistics"].replace_partitions(statistics_rows(statistics, keep=["snapshot"]))
    tables["lineups"].replace(lineups_rows(lineups.where(F.col("snapshot") == last)))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in tables.items():
        table.register(f"{database}.{name}")


STORED_PER_MATCH_SQL = """
SELECT f.fixture_id, f.fixture_rows, COALESCE(s.statistic_rows, 0) AS statistic_rows,
       COALESCE(s.reported_values, 0) AS reported_values, COALESCE(l.player_rows, 0) AS player_rows, COALESCE(l.starters, 0) AS starters
FROM (SELECT fixture_id, COUNT(*) AS fixture_rows FROM {database}.fixtures GROUP BY fixture_id) f
LEFT JOIN (SELECT fixture, COUNT(*) AS statistic_rows, COUNT(stat_value) AS reported_values
           FROM {database}.statistics GROUP BY fixture) s ON s.fixture = f.fixture_id
LEFT JOIN (SELECT match_id, COUNT(*) AS player_rows, COUNT(CASE WHEN role = 'starter' THEN 1 END) AS starters
           FROM {database}.lineups GROUP BY match_id) l ON l.match_id = CAST(f.fixture_id AS INT)
"""


def run_extracts(spark: SparkSession, responses_dir: str, staged_dir: str, warehouse: str, database: str = "football") -> DataFrame | None:
    """Process the responses in ``responses_dir`` and report what the tables of ``database`` hold for each match.

    None, with the tables as they were, if the responses list no match. A snapshot without matches changes nothing.
    """
    if not stage_responses(spark, responses_dir, staged_dir):
        return None
    load_staged(spark, staged_dir, warehouse, database)
    return spark.sql(STORED_PER_MATCH_SQL.format(database=database))
