"""Quarterly means taken side by side, so that a series moves as few, wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quarters of a key that are averaged side by side in one row.
SPAN = 16


def quarter_means(
    df: DataFrame, keys: Sequence[str], period: Column, means: dict[str, Column], others: dict[str, Column] | None = None, together: Sequence[str] = ()
) -> DataFrame:
    """Means of ``means`` per key and ``period``, with a row for every quarter of a span that holds any.

    The quarters of a span stay in one row until they have moved, so a key's
    names move once per span and copies are combined before that.  ``others``
    are aggregates over the whole span, repeated in its rows.  With
    ``together``, rows equal in these columns end up in one partition, and
    windows or groups of them need no further shuffle.
    """
    spans = _spans(df, keys, period, means, others or {}, together)
    quarters = F.array(*[F.struct((F.col("_span") * SPAN + n).alias("period"), *[F.col(f"_{name}_{n}").alias(name) for name in means]) for n in range(SPAN)])
    return spans.select(*keys, *(others or {}), F.inline(quarters))


def quarter_lists(df: DataFrame, keys: Sequence[str], period: Column, mean: Column, together: Sequence[str] = ()) -> DataFrame:
    """One row per key with ``values``: its quarters as ``(period, v)`` in order, ``v`` being the mean of ``mean``.

    Quarters without a mean are left out.  Whole spans are gathered, so a task
    never holds a key's names once per quarter.  ``together`` is some or all of
    ``keys``, and works as in :func:`quarter_means`.
    """
    spans = _spans(df, keys, period, {"v": mean}, {}, together or keys)
    span = F.struct("_span", F.array(*[f"_v_{n}" for n in range(SPAN)]).alias("means"))
    gathered = spans.groupBy(*keys).agg(F.sort_array(F.collect_list(span)).alias("_spans"))
    placed = lambda own: F.transform(own["means"], lambda v, n: F.struct((own["_span"] * SPAN + n).alias("period"), v.alias("v")))
    return gathered.select(*keys, F.filter(F.flatten(F.transform("_spans", placed)), lambda x: x["v"].isNotNull()).alias("values"))


def _spans(df: DataFrame, keys: Sequence[str], period: Column, means: dict[str, Column], others: dict[str, Column], together: Sequence[str]) -> DataFrame:
    """One row per key and span: ``_span``, a column ``_<name>_<n>`` for each mean of its quarter ``n``, and ``others``."""
    placed = df.withColumns({"_span": F.floor(period / SPAN).cast("int"), "_at": F.coalesce(F.pmod(period, F.lit(SPAN)), F.lit(0))})
    cells = [F.avg(F.when(F.col("_at") == n, mean)).alias(f"_{name}_{n}") for n in range(SPAN) for name, mean in means.items()]
    spans = placed.groupBy(*keys, "_span").agg(*cells, *[own.alias(name) for name, own in others.items()])
    return spans.repartition(*together) if together else spans
