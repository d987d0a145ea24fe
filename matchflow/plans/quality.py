"""Data quality: column profiles, name variants, orphaned details, validation
with quarantine, and resolving statistics rows to teams by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions import decode_literal, read_long, read_stat_number, trim_ws
from matchflow.functions.text import normalise_name
from matchflow.plans.common import PLAYER_LIST, STAT_ENTRIES, current_fixtures
from matchflow.sources.tables import STAGED_TABLES, load_table, run_dir

# White space for profiling: space, tab, line breaks and the non-breaking space.
_WS = r"[ \t\n\r\x{00A0}]"


# --------------------------------------------------------------------------- profile

def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: nulls, blank and padded text, distinct values, duplicate rows.

    The table is unpivoted to (column, value) pairs, so the exact distinct
    count is one aggregation keyed by column and value, spread across the
    cluster, rather than one distinct aggregate per column.
    """
    cols = df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
        for c in cols])).alias("p")).select("p.*")
    blank = F.col("v").rlike(rf"^{_WS}*$")
    padded = ~blank & F.col("v").rlike(rf"^{_WS}|{_WS}$")
    stats = long.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.col("v").isNotNull() & blank).alias("blanks"),
        F.count_if(F.col("v").isNotNull() & padded).alias("padded"),
        F.count_distinct("v").alias("distinct_values"))
    dup = df.select(F.count("*")).scalar() - df.distinct().select(F.count("*")).scalar()
    return stats.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                        "blanks", "padded", "distinct_values", dup.alias("duplicate_rows"))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the three staged tables."""
    out = None
    for t in STAGED_TABLES:
        p = profile_table(load_table(spark, data_dir, t), t)
        out = p if out is None else out.unionByName(p)
    return out


# --------------------------------------------------------------------------- names

def _team_name_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    fx = load_table(spark, data_dir, "staged_fixtures")
    sides = fx.select(F.inline(F.array(
        F.struct(F.col("teams_home_id").alias("id"), F.col("teams_home_name").alias("name")),
        F.struct(F.col("teams_away_id").alias("id"), F.col("teams_away_name").alias("name")))))
    st = load_table(spark, data_dir, "staged_statistics").select(
        F.col("team_id").alias("id"), F.col("team_name").alias("name"))
    lu = load_table(spark, data_dir, "staged_lineups").select(
        F.col("team_id").alias("id"), F.col("team_name").alias("name"))
    occ = sides.unionByName(st).unionByName(lu)
    return (occ.select(read_long("id").alias("team_id"), F.col("name").alias("team_name"))
               .where(F.col("team_id").isNotNull() & F.col("team_name").isNotNull()))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams whose name is written more than one way, with a canonical name each."""
    counts = _team_name_occurrences(spark, data_dir).groupBy("team_id", "team_name").agg(
        F.count("*").alias("occurrences"))
    per_team = counts.groupBy("team_id").agg(
        F.count("*").alias("_names"),
        F.min_by("team_name", F.struct(-F.col("occurrences"), F.col("team_name"))).alias("canonical"))
    j = counts.join(per_team.where(F.col("_names") >= 2), "team_id")
    return j.select("team_id", "team_name", "occurrences", "canonical",
                    (normalise_name("team_name") == normalise_name("canonical")).alias("same_normalised"))


def team_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team id and side of each distinct (fixture, team_name) of staged statistics,
    by matching the name to the match's two teams."""
    st = (load_table(spark, data_dir, "staged_statistics")
          .select("fixture", "team_name").distinct()
          .withColumn("fixture_id", read_long(trim_ws("fixture"))))
    cur = current_fixtures(load_table(spark, data_dir, "staged_fixtures"),
                           ["teams_home_id", "teams_home_name", "teams_away_id", "teams_away_name"])
    cur = cur.select(F.col("fixture_id_n").alias("fixture_id"), "teams_home_id", "teams_home_name",
                     "teams_away_id", "teams_away_name")
    j = st.join(cur, "fixture_id", "left")
    n = normalise_name("team_name")
    is_home = F.coalesce(n == normalise_name("teams_home_name"), F.lit(False))
    is_away = F.coalesce(n == normalise_name("teams_away_name"), F.lit(False))
    side = F.when(is_home & ~is_away, "home").when(is_away & ~is_home, "away")
    j = j.withColumn("side", side)
    raw = F.when(F.col("side") == "home", F.col("teams_home_name")).otherwise(F.col("teams_away_name"))
    rid = F.when(F.col("side") == "home", F.col("teams_home_id")).otherwise(F.col("teams_away_id"))
    return j.select("fixture", "team_name", "side",
                    F.when(F.col("side").isNotNull(), read_long(rid)).alias("resolved_team_id"),
                    F.when(F.col("side").isNotNull(), F.col("team_name") == raw).alias("exact"))


# --------------------------------------------------------------------------- orphans

def orphan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and lineup rows without a known, played match or not of its two teams."""
    cur = current_fixtures(load_table(spark, data_dir, "staged_fixtures"),
                           ["teams_home_id", "teams_away_id", "fixture_status_short"])
    cur = cur.select(F.col("fixture_id_n").alias("_fid"), read_long("teams_home_id").alias("_h"),
                     read_long("teams_away_id").alias("_a"), F.col("fixture_status_short").alias("_s"))

    def rows(table: str, source: str) -> DataFrame:
        return (load_table(spark, data_dir, table)
                .select(F.lit(source).alias("source"), "fixture", "team_id", "snapshot").distinct())

    details = rows("staged_statistics", "statistics").unionByName(rows("staged_lineups", "lineups"))
    j = details.join(cur, read_long("fixture") == F.col("_fid"), "left")
    tid = read_long("team_id")
    reason = (F.when(F.col("_fid").isNull(), "unknown_fixture")
               .when(~F.coalesce((tid == F.col("_h")) | (tid == F.col("_a")), F.lit(False)),
                     "team_not_in_match")
               .when(~F.coalesce(F.col("_s") == "FT", F.lit(False)), "match_not_played"))
    return (j.select("source", "fixture", "team_id", "snapshot", reason.alias("reason"))
             .where(F.col("reason").isNotNull()))


# --------------------------------------------------------------------------- validation

def _issues(*checks: tuple[str, Column]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def _quarantine(spark: SparkSession, checked: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write failing rows to a quarantine table and clean rows to their own
    table, in one pass over the checked rows; returns the quarantine table."""
    base = (out_dir or run_dir(spark, "quarantine")).rstrip("/")
    (checked.withColumn("_status", F.when(F.size("issues") > 0, "quarantine").otherwise("clean"))
     .write.mode("overwrite").partitionBy("_status").parquet(f"{base}/{name}"))
    stored = spark.read.schema(f"{checked.schema.toDDL()}, _status STRING").parquet(f"{base}/{name}")
    return stored.where(F.col("_status") == "quarantine").drop("_status")


def validate_lineups(staged_lineups: DataFrame) -> DataFrame:
    rows = staged_lineups.dropDuplicates(["fixture", "team_id", "snapshot"])
    s = decode_literal("start_xi", PLAYER_LIST)
    b = decode_literal("substitutes", PLAYER_LIST)
    x = rows.select("fixture", "team_id", "snapshot", "formation", s.alias("s"), b.alias("b"))
    both = F.concat(F.coalesce("s", F.array()), F.coalesce("b", F.array()))
    ids = F.filter(F.transform(both, lambda p: p["player"]["id"]), lambda v: v.isNotNull())
    nums = F.filter(F.transform(both, lambda p: p["player"]["number"]), lambda v: v.isNotNull())
    undecodable = F.col("s").isNull() | F.col("b").isNull()
    both_empty = (F.size("s") == 0) & (F.size("b") == 0)
    checked = x.select(
        "fixture", "team_id", "snapshot",
        F.when(F.col("s").isNotNull(), F.size("s")).cast("int").alias("starters"),
        F.when(F.col("b").isNotNull(), F.size("b")).cast("int").alias("substitutes"),
        _issues(
            ("undecodable", undecodable),
            ("empty", F.coalesce(both_empty, F.lit(False))),
            ("starters_not_11", F.col("s").isNotNull() & ~F.coalesce(both_empty, F.lit(False))
             & (F.size("s") != 11)),
            ("repeated_player", F.size(ids) != F.size(F.array_distinct(ids))),
            ("repeated_number", F.size(nums) != F.size(F.array_distinct(nums))),
            ("missing_position", F.exists(both, lambda p: p["player"]["pos"].isNull())),
            ("no_formation", F.coalesce(trim_ws("formation") == "", F.lit(True))),
        ).alias("issues"))
    return checked


def lineup_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lineups with decoding, size, duplicate, number, position or formation problems.

    Failing lineups go to a quarantine table and clean ones to a separate table.
    """
    checked = validate_lineups(load_table(spark, data_dir, "staged_lineups"))
    return _quarantine(spark, checked, "lineups", out_dir)


def validate_statistics(staged_statistics: DataFrame) -> DataFrame:
    rows = staged_statistics.dropDuplicates(["fixture", "team_id", "snapshot"])
    e = decode_literal("statistics", STAT_ENTRIES)
    x = rows.select("fixture", "team_id", "snapshot", F.col("statistics").isNull().alias("missing"),
                    e.alias("e"))
    types = F.filter(F.transform("e", lambda t: t["type"]), lambda v: v.isNotNull())
    poss = F.get(F.filter("e", lambda t: t["type"] == "Possession"), 0)["value"]
    x = x.withColumn("_poss", read_stat_number(poss))
    others = F.collect_list(F.when(F.col("_poss").isNotNull(), F.struct("team_id", "_poss"))) \
        .over(Window.partitionBy("fixture", "snapshot"))
    x = x.withColumn("_others", others)
    mismatch = F.col("_poss").isNotNull() & F.exists(
        "_others", lambda o: (o["team_id"] != F.col("team_id")) & ((o["_poss"] + F.col("_poss")) != 100))
    bad_value = F.exists("e", lambda t: t["value"].isNotNull() & read_stat_number(t["value"]).isNull())
    return x.select(
        "fixture", "team_id", "snapshot",
        F.when(F.col("e").isNotNull(), F.size("e")).cast("int").alias("entries"),
        _issues(
            ("missing", F.col("missing")),
            ("undecodable", ~F.col("missing") & F.col("e").isNull()),
            ("empty", F.coalesce(F.size("e") == 0, F.lit(False))),
            ("null_type", F.coalesce(F.exists("e", lambda t: t["type"].isNull()), F.lit(False))),
            ("repeated_type", F.coalesce(F.size(types) != F.size(F.array_distinct(types)), F.lit(False))),
            ("bad_value", F.coalesce(bad_value, F.lit(False))),
            ("possession_mismatch", F.coalesce(mismatch, F.lit(False))),
        ).alias("issues"))


def statistics_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics rows with missing, undecodable, malformed or inconsistent entries.

    Failing rows go to a quarantine table and clean ones to a separate table.
    """
    checked = validate_statistics(load_table(spark, data_dir, "staged_statistics"))
    return _quarantine(spark, checked, "statistics", out_dir)


__all__ = ["data_quality_profile", "name_variants", "team_name_resolution", "orphan_details",
           "lineup_validation", "statistics_validation"]
