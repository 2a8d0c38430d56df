"""Repair of conversations whose turns do not follow each other as they should.

A sound conversation has no turns, or an optional system turn and then pairs of a
user and an assistant turn.  Turns that say nothing or repeat an earlier one must
go; those that break off may stay at a price.  The edits, with their costs: keep
a turn (K, 0), give it the role that is due (R, 3), delete it (D, 4), insert an
empty turn of the role that is due (I, 3); a turn that breaks off and stays costs 3
more.  Of all cheapest repairs, the one whose letters come first is taken.

Items are "so many turns are dealt with, and the result so far ends like this".
An edit deduces one item from another and adds its cost and letter, so a
deduction is never lighter than what it came from: items come off the agenda
lightest first, each is final when it does, and the search ends with the first
that is a whole conversation (Knuth's generalisation of shortest paths).  Long
conversations are solved in spans of ``SPAN`` turns, from each way in to each way out;
two neighbouring spans deduce a longer one.

Turns are put in order by turn (null first), role and text.  Null roles and
texts count as empty, and a null conversation id is one conversation.  Only a
turn's role and fault, two bytes, are held for a whole conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.llm.digests import joined_digests
from ledgerlane.session import materialize

SPAN = 256
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

#: What a result may end like, and what a turn of each role makes of it.
NOTHING, SYSTEM, USER, WHOLE = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): WHOLE, (WHOLE, "u"): USER}
DUE = {NOTHING: "u", SYSTEM: "u", USER: "a", WHOLE: "u"}

_EDITS = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("edit", pa.string()), ("place", pa.int64()),
                    ("due", pa.string()), ("cost", pa.int64())])
_EDITS_SCHEMA = "conv_id long, at long, edit string, place long, due string, cost long"


def _edits(turn: tuple[str, str], end: int) -> Iterator[tuple[int, str, int]]:
    """The edits of one (role initial, fault) turn after a result that ends like ``end``: cost, letter, new end."""
    initial, fault = turn
    yield DELETE, "D", end
    if fault not in ("blank", "duplicate"):
        more = BROKEN_OFF if fault == "truncated" else 0
        if (end, initial) in FOLLOWS:
            yield more, "K", FOLLOWS[end, initial]
        yield REROLE + more, "R", FOLLOWS[end, DUE[end]]


def lightest(turns: list[tuple[str, str]], begin: int, wanted: set[int]) -> dict[int, tuple[int, str]]:
    """The lightest (cost, letters) that lead from the end ``begin`` over all ``turns`` to each of the ``wanted`` ends."""
    agenda, final, found = [(0, "", 0, begin)], set(), {}
    while agenda and len(found) < len(wanted):
        cost, letters, done, end = heapq.heappop(agenda)
        if (done, end) in final:
            continue
        final.add((done, end))
        if done == len(turns) and end in wanted:
            found[end] = cost, letters
        if done < len(turns):
            for more, letter, after in _edits(turns[done], end):
                heapq.heappush(agenda, (cost + more, letters + letter, done + 1, after))
        heapq.heappush(agenda, (cost + INSERT, letters + "I", done, FOLLOWS[end, DUE[end]]))
    return found


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a whole conversation."""
    ways = {NOTHING: (0, "")}
    for begin in range(0, len(turns), SPAN):
        span = turns[begin : begin + SPAN]
        # The last span need not look for ends that are no whole conversation.
        wanted = {NOTHING, WHOLE} if begin + SPAN >= len(turns) else {NOTHING, SYSTEM, USER, WHOLE}
        longer: dict[int, tuple[int, str]] = {}
        for end, (cost, letters) in ways.items():
            reachable = wanted if end == NOTHING else wanted - {NOTHING, SYSTEM} | ({SYSTEM} & wanted if end == SYSTEM else set())
            for after, (more, further) in lightest(span, end, reachable).items():
                way = (cost + more, letters + further)
                longer[after] = min(way, longer.get(after, way))
        ways = longer
    return min(ways[end] for end in (NOTHING, WHOLE) if end in ways)


def read_edits(turns: list[tuple[str, str]], letters: str) -> Iterator[tuple[str, int | None, str | None, int]]:
    """For each letter of a repair: the letter, the turn it is about, the role given to it and its cost."""
    place, end = 0, NOTHING
    for letter in letters:
        initial = DUE[end] if letter in "RI" else turns[place][0]
        cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
        if letter in "KR" and turns[place][1] == "truncated":
            cost += BROKEN_OFF
        yield letter, None if letter == "I" else place, ROLES[initial] if letter in "RI" else None, cost
        if letter != "D":
            end = FOLLOWS[end, initial]
        place += letter != "I"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    given = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))))
    waiting: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), _EDITS)], schema=_EDITS)

    for conv_id, own in groupby(given, key=lambda r: r[0]):
        turns = [r[1:] for r in own]
        for at, (letter, place, due, cost) in enumerate(read_edits(turns, cheapest_repair(turns)[1])):
            waiting.append((conv_id, at, letter, place, due, cost))
            if len(waiting) == 1 << 14:
                yield batch()
                waiting.clear()
    if waiting:
        yield batch()


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their place, first fault and whether the role may not follow the one before.

    ``fault`` is blank, duplicate (of an earlier turn's role and text),
    truncated (its last character ends no sentence) or null.  ``new_turn``
    marks the first row of each turn number.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    placed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).select(
        "*", (F.row_number().over(order) - 1).cast("long").alias("place"), initial.alias("initial"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("same"),
    )
    copies = Window.partitionBy("conv_id", "same").orderBy("place")
    fault = (
        F.when(said == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return placed.withColumn("fault", fault).drop("same")


def plan_repairs(faults: DataFrame) -> DataFrame:
    """The edits of every conversation's cheapest repair, from ``find_faults``, numbered by ``at``.

    ``place`` is the turn an edit is about (null: an inserted one) and ``due``
    the role it gets (null: its own).
    """
    codes = faults.select("conv_id", "place", "initial", "fault")
    return codes.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_plan, _EDITS_SCHEMA)


def repair(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, at (their order), role, text and the edit that each turn went through."""
    own = faults.select("conv_id", "place", "role", "text")
    same = edits["conv_id"].eqNullSafe(own["conv_id"]) & (edits["place"] == own["place"])
    return edits.where("edit <> 'D'").join(own, same, "left").select(
        edits["conv_id"], "at", F.coalesce("due", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each of ``conversations`` (conv_id): its faults, its cheapest repair and a digest of the result.

    A conversation without turns has no faults and an empty repair.
    """
    faults = materialize(find_faults(turns))
    edits = materialize(plan_repairs(faults))
    counted = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    letters = F.array_join(F.sort_array(F.collect_list(F.struct("at", "edit")))["edit"], "")
    planned = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), letters.alias("audit"))
    lines = repair(faults, edits).withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = joined_digests(lines, "conv_id", ["at"], "line", "\n")
    out = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (counted, planned, digests.withColumnRenamed("sha256", "repaired_sha256")):
        part = part.withColumnRenamed("conv_id", "_own")
        out = out.join(part, out["conv_id"].eqNullSafe(part["_own"]), "left").drop("_own")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return out.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"),
    )
