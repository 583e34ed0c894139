"""Interleaving sources by target weights with proportionate-fair scheduling.

Every source is cut into runs of half a block of documents.  Time runs in slots
of one run.  A source with share ``w`` must deliver its run ``j`` no earlier than
slot ``j / w`` and before slot ``(j + 1) / w``, and of the released runs the one
with the earliest deadline is served.

The schedule is made in two steps, so that it can be of any length.  Spark's driver
deals the runs of each source to at most a few thousand stretches, earliest deadline
first; at their bounds every source is less than one run from its exact share.
The slots of a stretch are then scheduled on the executors in the same way, less
than one run from an even spread.  A source is therefore always less than two runs,
or one block, away from its share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import numbered, saved

# Share of a source without a usable weight.
LEAST_SHARE = 0.001
# Rounding errors of divided weights, in runs.
ROUNDING = 1e-6
# Stretches have at least so many slots, and more where there would be too many of them.
STRETCH_SLOTS = 512
MOST_STRETCHES = 4096
# Slots that are scheduled before they are added to those of their stretch.
BATCH_SLOTS = 64
STRETCH_SCHEMA = "first_slot long, slots long, sources array<string>, starts array<long>, quotas array<long>"


def flattened_weights(docs: DataFrame, exponent: float = 0.5, source: str = "source") -> DataFrame:
    """``(source, weight)`` with weights in proportion to a power of each source's documents.

    An exponent below 1 gives small sources more than their natural share.
    """
    return docs.groupBy(F.coalesce(F.col(source), F.lit("")).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", block: int = 100) -> DataFrame:
    """``docs`` with their place in the mixture: ``mix_slot`` and ``mix_place`` inside the slot's block.

    ``weights`` holds ``source, weight``, one row per source; the sources are a
    bounded set of named corpora, at most a few thousand.  Weights need not add
    up to one; a source whose weight is missing, null or not positive gets a
    thousandth, so that every document has a place.  A null source counts as
    the source named ''.  When a source has run out, the others share its slots
    in proportion to their weights, and their shares count from there.

    Within a source the documents stand in a fixed random order of their ids.
    Rows are neither dropped nor repeated, repeated ids included.  A slot holds
    half a ``block`` of one source, or a whole one if ``block`` is 1.
    """
    extra = ("_source", "_place", "_run", "mix_slot", "mix_place")
    size = max(1, block // 2)
    named = docs.drop(*extra).withColumn("_source", F.coalesce(F.col(source_col), F.lit("")))
    placed = numbered(named, ["_source"], [id_col], "_place").withColumn("_run", F.floor(F.col("_place") / size))
    sizes = named.groupBy("_source").agg(F.ceil(F.count("*") / size).alias("runs"))
    slots = saved(run_slots(sizes, weights), "mixture_slots")
    return placed.join(slots, ["_source", "_run"]).withColumn("mix_place", F.col("_place") % size).drop("_source", "_place", "_run")


def run_slots(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """The slot of every run: ``_source, _run, mix_slot``, from ``_source, runs`` and ``source, weight``."""
    shares = sizes.join(weights.select(F.coalesce("source", F.lit("")).alias("_source"), "weight"), "_source", "left")
    rows = sorted(shares.collect(), key=lambda r: r["_source"])
    usable = [r["weight"] if r["weight"] and r["weight"] > 0 else 0.0 for r in rows]
    least = LEAST_SHARE * (sum(usable) or 1.0)
    names = [r["_source"] for r in rows]
    dealt = [
        (first, int(quotas.sum()), [names[i] for i in own], starts.tolist(), quotas.tolist())
        for first, own, starts, quotas in stretches([r["runs"] for r in rows], [float(w) or least for w in usable])
    ]
    served = sizes.sparkSession.createDataFrame(dealt, STRETCH_SCHEMA).select("*", F.posexplode(_served_runs()).alias("at", "run"))
    source = F.get("sources", F.col("run.source"))
    return served.select(source.alias("_source"), (F.get("starts", F.col("run.source")) + F.col("run.turn")).alias("_run"), (F.col("first_slot") + F.col("at")).alias("mix_slot"))


def stretches(runs: Sequence[int], weights: Sequence[float]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First slot of each stretch, the sources served in it, and each one's first run and number of runs.

    A stretch takes the runs that are due by its end, and fills up with the
    earliest deadlines among those released.  When a source has run out, the
    shares of the others count anew from there.
    """
    left, done, weight = np.array(runs, np.int64), np.zeros(len(runs), np.int64), np.array(weights)
    length, slot = max(STRETCH_SLOTS, -(-int(left.sum()) // MOST_STRETCHES)), 0
    while left.any():
        active = np.flatnonzero(left)
        share, most = weight[active] / weight[active].sum(), left[active]
        end = int(np.ceil((most / share).min() - ROUNDING))
        served = np.zeros(len(active), np.int64)
        for until in [*range(length, end, length), end]:
            due = np.maximum(served, np.minimum(most, np.floor(until * share + ROUNDING).astype(np.int64)))
            released = np.flatnonzero(due < np.minimum(most, np.ceil(until * share - ROUNDING)))
            early = released[np.argsort((due[released] + 1) / share[released], kind="stable")]
            due[early[: max(0, until - int(due.sum()))]] += 1
            quotas = due - served
            own = np.flatnonzero(quotas)
            yield slot, active[own], done[active[own]] + served[own], quotas[own]
            slot, served = slot + int(quotas.sum()), due
        done[active] += served
        left[active] -= served


def _served_runs() -> Column:
    """The run served in each slot of a stretch: the place of its ``source`` in the row's lists, and its ``turn`` from 0."""
    slots, quotas = F.col("slots"), F.col("quotas")

    def serve(state: Column, slot: Column) -> Column:
        def deadline(quota: Column, i: Column) -> Column:
            turn = F.get(state["done"], i)
            released = (turn < quota) & (turn * slots < (slot + 1) * quota)
            return F.when(released, F.struct(F.ceil((turn + 1) * slots / quota).alias("deadline"), i.alias("source"), turn.alias("turn")))

        chosen = F.array_min(F.transform(quotas, deadline))
        return F.struct(chosen["source"].alias("source"), chosen["turn"].alias("turn"))

    def advance(state: Column, slot: Column) -> Column:
        run = serve(state, slot)
        done = F.transform(state["done"], lambda turn, i: turn + (i == run["source"]).cast("long"))
        return F.struct(done.alias("done"), F.array_append(state["runs"], run).alias("runs"))

    none = F.array().cast("array<struct<source:int,turn:bigint>>")
    start = F.struct(F.transform(quotas, lambda quota: F.lit(0).cast("long")).alias("done"), none.alias("runs"))

    def batch(state: Column, first: Column) -> Column:
        own = F.sequence(first, F.least(first + BATCH_SLOTS, slots) - 1)
        after = F.aggregate(own, F.struct(state["done"].alias("done"), none.alias("runs")), advance)
        return F.struct(after["done"].alias("done"), F.concat(state["runs"], after["runs"]).alias("runs"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), slots - 1, F.lit(BATCH_SLOTS).cast("long")), start, batch, lambda state: state["runs"])
