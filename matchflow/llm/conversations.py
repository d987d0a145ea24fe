"""Repair conversations so that user and assistant take turns, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can be kept, given another role, deleted, and
empty ones can be inserted. Each conversation's edits come from iterative-deepening
A*: a depth-first search that tries edits in ASCII order under a rising cost bound
and remembers failed states, so that the first path found is the cheapest, and the
least in ASCII order of those.

Conversations can be of any length. They are sorted over all partitions by turn, cut
into blocks of ``BLOCK`` turns and searched block by block for every way to enter and
leave a block; joining the blocks' cheapest paths gives the cheapest path of the whole.

Null roles and texts count as one space. Turns with equal numbers follow each other by
role and hash of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.words import small_batches

#: Turns that one search covers.
BLOCK = 16
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: What a turn needs: nothing, a cost of 1 if it stays, deletion.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# What the roles so far allow next: anything, a user after the system, an assistant, a user or the end.
START, AFTER_SYSTEM, AFTER_USER, AFTER_PAIR, END = range(5)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_PAIR, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_PAIR}

Route = tuple[int, str]  # cost and edit initials
Routes = dict[tuple[int, int], Route]  # by state before and after


def wanted(state: int) -> str:
    """Initial of the role that an inserted or renamed turn takes in ``state``."""
    return "a" if state == AFTER_USER else "u"


@lru_cache(maxsize=100_000)
def search(turns: tuple[tuple[str, int], ...], start: int, goal: int) -> Route | None:
    """The cheapest edits, ASCII-least among equals, that lead over ``turns`` (role initial, fault) from state
    ``start`` to ``goal``; None if none do. The path ends with the last turn, unless the goal is ``END``."""
    least = [0]  # of the turns from i on, whatever their neighbours
    for initial, fault in reversed(turns):
        least.append(least[-1] + (3 if fault >= BLANK else min(3, fault + 2 * (initial not in "uas" or not initial))))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}  # state -> largest budget that did not do

    def path(i: int, state: int, budget: int) -> str | None:
        if budget < least[i] or failed.get((i, state), -1) >= budget:
            return None
        if i == len(turns) and (state == goal or goal == END and state in (START, AFTER_PAIR)):
            return ""
        edits = []
        if i < len(turns):
            initial, fault = turns[i]
            edits.append(("D", i + 1, state, 3))
        if i < len(turns) or goal == END:
            edits.append(("I", i, NEXT[state, wanted(state)], 2))
        if i < len(turns) and fault < BLANK:
            if (state, initial) in NEXT:
                edits.append(("K", i + 1, NEXT[state, initial], fault))
            edits.append(("R", i + 1, NEXT[state, wanted(state)], 2 + fault))
        for name, following, after, cost in edits:
            rest = path(following, after, budget - cost)
            if rest is not None:
                return name + rest
        failed[i, state] = budget
        return None

    for bound in range(least[0], 3 * len(turns) + 5):  # deleting all and inserting a pair always does
        found = path(0, start, bound)
        if found is not None:
            return bound, found
    return None


def routes(turns: tuple[tuple[str, int], ...], starts: Iterable[int], goals: Iterable[int]) -> Routes:
    found = {(s, g): search(turns, s, g) for s in starts for g in goals
             if not (g == START != s or g == AFTER_SYSTEM and s in (AFTER_USER, AFTER_PAIR))}
    return {k: v for k, v in found.items() if v is not None}


def joined(first: Routes, second: Routes) -> Routes:
    """The best routes over two neighbouring stretches. No path over a stretch begins another one, as each ends
    with its last turn; so the least whole path is made of least parts."""
    out: Routes = {}
    for (start, middle), (cost, path) in first.items():
        for (entry, goal), (more, rest) in second.items():
            if entry == middle:
                new = (cost + more, path + rest)
                if (start, goal) not in out or new < out[start, goal]:
                    out[start, goal] = new
    return out


def best_routes(turns: list[tuple[str, int]], starts: Iterable[int], goals: Iterable[int]) -> Routes:
    """Routes over a stretch of any length, searched in blocks and joined in pairs."""
    cut = [tuple(turns[i:i + BLOCK]) for i in range(0, len(turns), BLOCK)] or [()]
    states = range(END)
    parts = [routes(block, starts if i == 0 else states, goals if i == len(cut) - 1 else states)
             for i, block in enumerate(cut)]
    while len(parts) > 1:
        parts = [joined(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


# ---- faults and edits of every conversation

COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")
STRETCH = ("conv_id long, part int, first_turn long, last_turn long, " + ", ".join(f"{c} long" for c in COUNTS)
           + ", first_role string, last_role string, routes array<struct<start:int,goal:int,cost:long,path:string>>")
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def ordered_columns() -> list:
    """The order of a conversation's turns."""
    return [F.col("turn").asc_nulls_first(), "role", "digest"]


def with_digest(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text without nulls in the last two, and a hash of the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest and ``fault`` of every turn; copies within one turn number are left to the reader
    of the sorted rows. Repeated texts are found by counting first, so that a common one is no hot key."""
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", BLANK).when(F.substring(end, -1, 1).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    rows = with_digest(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    place = F.coalesce("turn", F.lit(-(1 << 63)))
    again = (rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"))
             .agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    same = (F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")))
    repeated = (F.col("fault") != BLANK) & (place > F.col("_first"))
    return (rows.join(again, same, "left")
            .select("conv_id", "turn", "role", "digest", F.when(repeated, DUPLICATE).otherwise(F.col("fault")).alias("fault")))


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the sorted turns of a partition, one row per conversation.

    Its first and last conversation may go on in other partitions and so get routes for every state there.
    """
    part = TaskContext.get().partitionId()
    fields = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
                        *((c, pa.int64()) for c in COUNTS), ("first_role", pa.string()), ("last_role", pa.string()),
                        ("routes", pa.list_(pa.struct([("start", pa.int32()), ("goal", pa.int32()), ("cost", pa.int64()), ("path", pa.string())])))])
    out: list[dict] = []
    now, codes, before = None, [], None
    first = True

    def close(last: bool) -> None:
        found = best_routes(codes, range(END) if first else [START], range(END) if last else [END])
        out.append(now | {"routes": [{"start": s, "goal": g, "cost": c, "path": p} for (s, g), (c, p) in found.items()]})

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "digest", "fault"))):
            conv, turn, role, _, fault = row
            initial = role[:1]
            if now is None or conv != now["conv_id"]:
                if now is not None:
                    close(last=False)
                    first = False
                now = dict.fromkeys(COUNTS, 0) | {"conv_id": conv, "part": part, "first_turn": turn, "last_turn": None, "first_role": initial}
                codes, before = [], None
            elif before[:4] == row[:4] and fault != BLANK:
                fault = DUPLICATE
            now["illegal"] += bool(codes) and now["last_role"] + initial not in ("su", "ua", "au")
            now["turns"] += turn is not None and turn != now["last_turn"]
            if now["first_turn"] is None:
                now["first_turn"] = turn
            now["last_turn"], now["last_role"] = turn, initial
            if fault != SOUND:
                now[{BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}[fault]] += 1
            codes.append((initial, fault))
            before = row
        if len(out) >= 1000:
            yield pa.RecordBatch.from_pylist(out, fields)
            out = []
    if now is not None:
        close(last=True)
        yield pa.RecordBatch.from_pylist(out, fields)


def summed_up(parts: list[dict]) -> dict:
    """One conversation's report from its stretches in order."""
    total = {c: sum(p[c] for p in parts) for c in COUNTS}
    for a, b in zip(parts, parts[1:]):
        total["illegal"] += a["last_role"] + b["first_role"] not in ("su", "ua", "au")
        total["turns"] -= a["last_turn"] is not None and a["last_turn"] == b["first_turn"]
    found = [{(r["start"], r["goal"]): (r["cost"], r["path"]) for r in p["routes"]} for p in parts]
    if not any(goal == END for _, goal in found[-1]):
        found.append(routes((), range(END), [END]))
    while len(found) > 1:
        found = [joined(*found[i:i + 2]) if i + 1 < len(found) else found[i] for i in range(0, len(found), 2)]
    cost, audit = found[0][START, END]
    numbers = [n for p in parts for n in (p["first_turn"], p["last_turn"]) if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - total.pop("turns") if numbers else 0
    total.pop("turns", None)
    return total | {"gaps": gaps, "cost": cost, "audit": audit}


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns per conv_id: gaps in the turn numbers, the number of blank, duplicate and truncated turns and of
    ill-matched neighbours, the cost of the edits, and ``audit``: the initials of Delete, Insert, Keep and Rerole.
    """
    keys = ["conv_id", *ordered_columns()]
    found = with_faults(turns).repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(stretches, STRETCH)
    parts = found.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("part", *(c for c in found.columns if c not in ("conv_id", "part"))))).alias("parts"))

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in REPORT.split(", ")])
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"conv_id": r["conv_id"]} | summed_up(r["parts"]) for r in batch.to_pylist()], fields)

    return parts.mapInArrow(reports, REPORT)


# ---- the repaired turns

REPAIRED = "conv_id long, position long, edit string, role string, text string"


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns that stay after the edits of ``report``: conv_id, position (from 1), edit, role, text.

    Each conversation's rows follow each other in one partition, in order. Its edits arrive ahead of its turns, so
    that texts are read as a stream and never held together.
    """
    rows = with_digest(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = report.select("conv_id", "audit", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")))
    both = rows.unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ordered_columns())

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        conv, audit, at, state, position = None, "", 0, START, 0
        out: list[tuple] = []

        def emit(edit: str, role: str, text: str) -> None:
            nonlocal state, position
            state, position = NEXT[state, role[:1]], position + 1
            out.append((conv, position, edit, role, text))

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                at += 1
                emit("I", ROLES[wanted(state)], "")

        for batch in small_batches(batches):
            for new, edits_of, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if edits_of is not None:
                    insert()
                    conv, audit, at, state, position = new, edits_of, 0, START, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    emit(edit, ROLES[wanted(state)] if edit == "R" else role, text)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)
                out = []
        insert()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)

    return both.mapInArrow(edited, REPAIRED)


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of the lines ``role:text`` of each conversation that :func:`repaired_turns` returns."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
        conv, digest = None, None
        for batch in batches:
            done = []
            for new, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 1:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = new, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), fields)], schema=fields)
        if digest:
            yield pa.RecordBatch.from_pydict({"conv_id": [conv], "repaired_sha256": [digest.hexdigest()]}, fields)

    return repaired.mapInArrow(hashes, "conv_id long, repaired_sha256 string")
