"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates user and
assistant turns, the last one being the assistant's.  Turns that are blank or
repeated must go.  The cheapest edits are a shortest path through a lattice of
the turns read so far and the role written last, searched from both ends.

Turns are brought into one order over all conversations and cut into stretches.
A stretch is reduced to two letters per turn, and all its shortest paths between
roles are worked out on their own, so a conversation of any length is shared
among many tasks.  Only the paths of its stretches are then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.common import WHITESPACE, saved

# Costs of edits.  A truncated turn that stays adds one.
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Turns of one stretch: two to the power of this.
STRETCH_BITS = 9

# What may be written next: role before (none, or an initial), next one.
_GRAMMAR = (("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u"))
_BEFORE = ("", "s", "u", "a")
_COMPLETE = ("", "a")
_LEGAL = {"su", "ua", "au"}


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns.

    Turns stand by number, nulls first; turns of one number keep the order in
    which they are read.  A null role or text counts as one space.

    The first table has a row per conversation, and zeros for those of
    ``conversations`` (a table with their ids) that have no turns:

    * ``gaps``: numbers missing between the first and the last;
    * ``blank``, ``duplicate`` (role and text stood before), ``truncated`` (no
      full stop, exclamation or question mark at the end): turns by their first fault;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest edits by their initials, in order.  Keep
      costs nothing, Rerole to user or assistant 2, Delete 3, Insert of an empty
      turn 2, and a truncated turn that stays 1.  Of equally cheap audits the first in
      the alphabet is taken.

    The second has the conversation's id, ``position`` from 0, ``edit``, ``role``
    and ``text`` of every turn of the repaired conversations.
    """
    given = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(n) for n, c in (("role", role_col), ("text", text_col))))
    rows = saved(_in_order(given), "ordered_turns")
    coded = _coded(rows)
    paths = saved(_joined(_stretches(coded)), "conversation_paths")
    counts = [F.count_if(F.col("fault") == f[0]).alias(f) for f in ("blank", "duplicate", "truncated")]
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = coded.groupBy("id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *counts)
    reports = found.join(paths.select(F.col("id").alias("own"), "illegal", "cost", "audit"), F.col("id").eqNullSafe(F.col("own"))).drop("own")
    if conversations is not None:
        wanted = conversations.select(F.col(id_col).alias("own")).distinct()
        numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in reports.columns[1:-1]]
        reports = wanted.join(reports, F.col("id").eqNullSafe(F.col("own")), "left").select(F.col("own").alias("id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"))

    edits = _edits(paths.select("id", F.explode("slices").alias("slice")).select("id", "slice.*"))
    texts = rows.select(F.col("place").alias("its_place"), F.col("role").alias("own"), "text")
    repaired = edits.join(texts, F.col("place") == F.col("its_place"), "left").select(
        F.col("id").alias(id_col), "position", "edit", F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return reports.withColumnRenamed("id", id_col), repaired


def _in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in one order over all conversations; neighbours have consecutive places."""
    order = [F.col("id"), F.col("turn").asc_nulls_first(), F.col("read")]
    dealt = turns.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.withColumn("place", F.monotonically_increasing_id()).drop("read")


def _coded(rows: DataFrame) -> DataFrame:
    """``id, turn, place`` of every turn, its role as an ``initial`` and the initial of its first ``fault``; a hyphen for any other."""
    text = F.rtrim("text", F.lit(WHITESPACE))
    initial = F.substring("role", 1, 1)
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    coded = rows.select(
        "id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(text == "", "b").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("own"),
    )
    firsts = rows.groupBy("id", "role", digest).agg(F.min("place").alias("first")).select("first")
    fault = F.when((F.col("own") != "b") & F.col("first").isNull(), "d").otherwise(F.col("own"))
    return coded.join(firsts, F.col("place") == F.col("first"), "left").select("id", "turn", "place", "initial", fault.alias("fault"))


def _stretches(coded: DataFrame) -> DataFrame:
    """Stretches of each conversation with the cheapest ``paths`` through them: ``id, first, initials, paths``."""
    turns = F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns")
    cut = coded.groupBy("id", F.shiftright("place", STRETCH_BITS).alias("stretch")).agg(turns)
    own = Window.partitionBy("id")
    letters = [F.array_join(F.col(f"turns.{c}"), "").alias(f"{c}s") for c in ("initial", "fault")]
    ends = [(F.col("stretch") == bound("stretch").over(own)).alias(name) for name, bound in (("opens", F.min), ("closes", F.max))]
    rows = cut.select("id", F.col("turns")[0]["place"].alias("first"), *letters, *ends)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, *columns = (c.to_pylist() for c in batch.columns)
            paths = pa.array([_paths(*row) for row in zip(*columns)], pa.list_(path))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], paths], names=["id", "first", "initials", "paths"])

    path = pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, first bigint, initials string, paths array<struct<before string, after string, cost bigint, audit string>>")


def _paths(initials: str, faults: str, opens: bool, closes: bool) -> list[tuple[str, str, int, str]]:
    """The cheapest path for each role before and after the stretch that its place in the conversation allows."""
    found = []
    for before in _BEFORE[:1] if opens else _BEFORE:
        for after in (_COMPLETE,) if closes else ((x,) for x in _BEFORE):
            if (best := cheapest_audit(initials, faults, before, after)) is not None:
                found.append((before, after[0], *best))
    return found


@lru_cache(maxsize=1 << 14)
def cheapest_audit(initials: str, faults: str, before: str = "", after: tuple[str, ...] = _COMPLETE) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits of turns given by role initials and faults.

    The role ``before`` was written last, and one of ``after`` must be in the
    end.  Two searches, from the start and from the end, each settle places of
    the lattice in the order of their cost.  Where they meet, two halves make a
    path; both go on until no path of equal cost can be left.
    """
    heaps = [[(0, 0, "", 0, before)], [(0, 0, "", len(initials), role) for role in after]]
    settled: list[dict[tuple[int, str], tuple[int, str]]] = [{}, {}]
    best = None
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = int(heaps[1][0][0] <= heaps[0][0][0])
        cost, depth, audit, at, role = heappop(heaps[back])
        if (at, role) in settled[back]:
            continue
        settled[back][at, role] = cost, audit
        meetings = [(at, role, 0, "")]
        for there, next_role, price, edit in _steps(initials, faults, at, role, back):
            meetings.append((there, next_role, price, edit))
            if (there, next_role) not in settled[back]:
                # Turns read count before the audit, as a kept turn costs nothing: all that leads to a place comes before it.
                heappush(heaps[back], (cost + price, depth + abs(there - at), edit + audit if back else audit + edit, there, next_role))
        for there, next_role, price, edit in meetings:
            if other := settled[1 - back].get((there, next_role)):
                own = other[1] + edit + audit if back else audit + edit + other[1]
                best = min(best or (cost + price + other[0], own), (cost + price + other[0], own))
    return best


def _steps(initials: str, faults: str, at: int, role: str, back: int) -> Iterator[tuple[int, str, int, str]]:
    """Places of the lattice one edit away, with the edit's cost and initial."""
    turn, there = (at - 1, at - 1) if back else (at, at + 1)
    inside = 0 <= turn < len(initials)
    if inside:
        yield there, role, DELETE, "D"
    for before, written in _GRAMMAR:
        here, other = (written, before) if back else (before, written)
        if here != role:
            continue
        if written != "s":
            yield at, other, INSERT, "I"
        if inside and faults[turn] not in "bd":
            late = TRUNCATED * (faults[turn] == "t")
            if initials[turn] == written:
                yield there, other, late, "K"
            elif written != "s":
                yield there, other, RENAME + late, "R"


def _joined(stretches: DataFrame) -> DataFrame:
    """The cheapest path through all stretches of each conversation: ``id, illegal, cost, audit, slices``."""
    parts = F.array_sort(F.collect_list(F.struct("first", "initials", "paths"))).alias("stretches")
    rows = stretches.groupBy("id").agg(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_join(own) for own in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*found), kinds))], names=["id", "illegal", "cost", "audit", "slices"])

    slice_ = pa.struct([("first", pa.int64()), ("initials", pa.string()), ("before", pa.string()), ("position", pa.int64()), ("audit", pa.string())])
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(slice_)]
    kind = rows.schema["id"].dataType.simpleString()
    slices = "array<struct<first bigint, initials string, before string, position bigint, audit string>>"
    return rows.mapInArrow(run, f"id {kind}, illegal bigint, cost bigint, audit string, slices {slices}")


def _join(stretches: list[dict]) -> tuple[int, int, str, list[dict]]:
    """Neighbours that may not stand together, and cost, audit and slices of the cheapest path through all stretches."""
    initials = "".join(s["initials"] for s in stretches)
    illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))
    # For each role written last: cost, audit, and the paths taken.
    best: dict[str, tuple[int, str, list[dict]]] = {"": (0, "", [])}
    for stretch in stretches:
        further: dict[str, tuple[int, str, list[dict]]] = {}
        for path in stretch["paths"]:
            if path["before"] in best:
                cost, audit, taken = best[path["before"]]
                own = cost + path["cost"], audit + path["audit"], [*taken, path]
                further[path["after"]] = min(further.get(path["after"], own), own, key=lambda x: x[:2])
        best = further
    cost, audit, taken = min(best.values(), key=lambda x: x[:2])
    slices, position = [], 0
    for stretch, path in zip(stretches, taken):
        slices.append({"first": stretch["first"], "initials": stretch["initials"], "before": path["before"], "position": position, "audit": path["audit"]})
        position += len(path["audit"]) - path["audit"].count("D")
    return illegal, cost, audit, slices


def _edits(slices: DataFrame) -> DataFrame:
    """Every turn that an audit leaves: ``id, place, position, edit, role``; no place for an inserted one, no role for a kept one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for n, own in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                left = list(_left(*own))
                at += [n] * len(left)
                rows += left
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *columns], names=["id", "place", "position", "edit", "role"])

    kind = slices.schema["id"].dataType.simpleString()
    return slices.mapInArrow(run, f"id {kind}, place bigint, position bigint, edit string, role string")


def _left(first: int, initials: str, before: str, position: int, audit: str) -> Iterator[tuple[int | None, int, str, str | None]]:
    turn = 0
    for edit in audit:
        if edit != "D":
            # A new role is the only one that may follow, except that a system turn is never made up.
            role = None if edit == "K" else "assistant" if before == "u" else "user"
            yield None if edit == "I" else first + turn, position, edit, role
            before = initials[turn] if role is None else role[0]
            position += 1
        turn += edit != "I"


def conversation_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id, sha256`` of each conversation written as lines of ``role:text``.

    A conversation's lines pass through one task, as a digest is worked out in
    order, but are never held together.
    """
    line = F.concat_ws(":", "role", "text").alias("line")
    rows = repaired.select(F.col(id_col).alias("id"), "position", line).repartition("id").sortWithinPartitions("id", "position")
    own = to_arrow_type(rows.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256))
        lines = (line for batch in small for line in zip(batch.column("id").to_pylist(), batch.column("line").to_pylist()))
        digests = ((id, _lines_digest(line for _, line in group)) for id, group in groupby(lines, key=lambda x: x[0]))
        while found := list(islice(digests, 1000)):
            ids, values = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, own), pa.array(values)], names=[id_col, "sha256"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, sha256 string")


def _lines_digest(lines: Iterator[str]) -> str:
    digest = hashlib.sha256(next(lines).encode())
    for line in lines:
        digest.update(b"\n" + line.encode())
    return digest.hexdigest()
