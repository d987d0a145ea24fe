"""A keyed table that a stream keeps current and that stays small.

Every micro-batch writes its rows into one of a ring of ``slots``. Before the ring is full, its slots are folded
into a base that holds one row per key. The base has two places: folding writes the free one, and a single row
added to the list of folds makes it count. A fold that stops before that is invisible and is simply done again; a
micro-batch that is processed again replaces its own slot. Readers start from the list of folds, so they see each
current row once at any time.

Nothing is deleted by path: places and slots are overwritten, so their number is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.relational import latest_rows, valid_response
from matchflow.sources.tables import run_dir
from matchflow.sources.warehouse import WarehouseTable
from matchflow.streaming.refresh import run_available, table_stream

SLOTS = 64
#: Batch number of a row that only fills an emptied place.
NONE = -1


class CompactedTable:
    """Rows of ``columns`` (DDL); per key of ``keys`` the one with the greatest ``order`` counts."""

    def __init__(self, spark: SparkSession, path: str, columns: str, keys: Sequence[str], order: Sequence[str], slots: int = SLOTS):
        self.spark, self.keys, self.order, self.slots = spark, list(keys), list(order), slots
        self.columns = [f.name for f in WarehouseTable(spark, path, columns).schema]
        self.pieces = WarehouseTable(spark, f"{path}/pieces", f"{columns}, batch BIGINT, slot INT", ("slot",))
        self.base = WarehouseTable(spark, f"{path}/base", f"{columns}, batch BIGINT, place INT", ("place",))
        self.folds = WarehouseTable(spark, f"{path}/folds", "upto BIGINT, place INT")
        for table in (self.pieces, self.base, self.folds):
            table.ensure()

    def folded(self) -> tuple[int, int]:
        """The last batch that the base holds, and the base's place."""
        last = self.folds.read().agg(F.max(F.struct("upto", "place"))).first()[0]
        return (last.upto, last.place) if last else (NONE, 0)

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in self.columns if c not in self.keys]
        return latest_rows(rows, self.keys, F.struct(*self.order), others).select(*self.columns)

    def current(self) -> DataFrame:
        """One row per key."""
        upto, place = self.folded()
        base = self.base.read().where((F.col("place") == place) & (F.col("batch") > NONE)).select(*self.columns)
        return self._latest(base.unionByName(self.pieces.read().where(F.col("batch") > upto).select(*self.columns)))

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a micro-batch; the same number again replaces them."""
        if batch - self.folded()[0] > self.slots:
            self.fold(batch - 1)
        self._put(self.pieces, self._latest(rows), batch, slot=batch % self.slots)

    def _put(self, table: WarehouseTable, rows: DataFrame, batch: int, **part: int) -> None:
        """Replace one part of ``table``; a part without rows keeps a row that no reader counts."""
        filler = self.spark.createDataFrame([(NONE,)], "batch BIGINT")
        full = rows.withColumn("batch", F.lit(batch).cast("long")).unionByName(filler, allowMissingColumns=True)
        for name, value in part.items():
            full = full.withColumn(name, F.lit(value))
        table.replace_partitions(full)

    def fold(self, upto: int | None = None) -> None:
        """Merge the base and all pieces up to a batch (default: the last one) into the base's other place."""
        done, place = self.folded()
        if upto is None:
            upto = self.pieces.read().agg(F.max("batch")).first()[0]
        if upto is None or upto <= done:
            return
        # pieces after ``upto`` may come along: they are read again later, and the greatest row still counts
        self._put(self.base, self.current(), upto, place=1 - place)
        self.folds.append(self.spark.createDataFrame([(upto, 1 - place)], "upto BIGINT, place INT"))

    def clear(self) -> None:
        """Empty the base's free place and all folded slots. Call it when no reader from before the last fold is left."""
        upto, place = self.folded()
        nothing = self.spark.createDataFrame([], self.base.schema).select(*self.columns)
        self._put(self.base, nothing, NONE, place=1 - place)
        old = self.pieces.read().groupBy("slot").agg(F.max("batch").alias("last")).where(F.col("last").between(NONE + 1, upto)).select("slot")
        empty = old.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in self.base.schema if f.name in self.columns),
                           F.lit(NONE).cast("long").alias("batch"), "slot")
        self.pieces.replace_partitions(self.spark.createDataFrame(empty.collect(), self.pieces.schema))  # a row per slot


# ---- lineups

_SLOTS = "ARRAY<STRUCT<player: STRUCT<id: INT, name: STRING, number: INT, pos: STRING, grid: STRING>>>"
LINEUPS = ("fixture_id BIGINT, landed_at TIMESTAMP, request_id BIGINT, "
           f"teams ARRAY<STRUCT<team_id: BIGINT, formation: STRING, starters: {_SLOTS}, substitutes: {_SLOTS}>>")


def lineup_rows(feed: DataFrame) -> DataFrame:
    """The lineups of every valid response with items, one row each."""
    teams = F.transform("response", lambda i: F.struct(i["team"]["id"].alias("team_id"), i["formation"].alias("formation"),
                                                       i["startXI"].alias("starters"), i["substitutes"].alias("substitutes")))
    return (feed.where(valid_response() & (F.size("response") > 0))
            .select(F.col("parameters.fixture").try_cast("bigint").alias("fixture_id"), "landed_at", "request_id", teams.alias("teams"))
            .where("fixture_id IS NOT NULL"))


def listed_players(lineups: DataFrame) -> DataFrame:
    """One row per entry of the starters and substitutes."""
    def tagged(players: str, role: str):
        return F.transform(F.coalesce(F.col(players), F.array()), lambda p: F.struct(F.lit(role).alias("role"), p["player"].alias("p")))

    return (lineups.select("fixture_id", "request_id", F.inline("teams"))
            .select("fixture_id", "request_id", "team_id", "formation", F.inline(F.concat(tagged("starters", "starter"), tagged("substitutes", "substitute"))))
            .select("fixture_id", "team_id", "formation", "role", F.col("p.id").alias("player_id"), F.col("p.name").alias("player_name"),
                    F.col("p.number").alias("player_number"), F.col("p.pos").alias("player_position"), "request_id"))


def refresh_lineups(spark: SparkSession, folder: str, table_dir: str, slots: int = SLOTS) -> CompactedTable:
    """Take the lineup responses that landed in ``folder`` since the last call into the table of current lineups."""
    table = CompactedTable(spark, f"{table_dir}/lineups", LINEUPS, ["fixture_id"], ["landed_at", "request_id"], slots)
    run_available(table_stream(spark, folder, "lineup_feed"), lambda batch, number: table.write(lineup_rows(batch), number), f"{table_dir}/checkpoint")
    return table


def compacted_lineups(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The players of every match's current lineups, from the landed feed read as a stream and compacted."""
    table = refresh_lineups(spark, data_dir, table_dir or run_dir(spark, "compacted-lineups"))
    table.fold()
    table.clear()
    return listed_players(table.current())
