"""Text recoding: whole-value dictionary lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.util import as_col


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Whole-value recode of a small, fixed mapping; unmapped values pass through.

    Matching is exact and case-sensitive.  For code lists that live in a table,
    use :func:`recode_with_table`, which joins instead of inlining a literal map.
    """
    if not mapping:
        return as_col(c)
    lit_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lit_map, as_col(c)), as_col(c))


def recode_with_table(df: DataFrame, column: str, codes: DataFrame, out: str | None = None) -> DataFrame:
    """Recode ``column`` through a ``(code, label)`` table; unmatched values pass through.

    The code table is deduplicated on ``code`` (the smallest label wins when a
    code is listed twice) and left-joined; the planner broadcasts it if it is small.
    """
    out = out or column
    lookup = codes.groupBy(F.col("code").alias("_rc_code")).agg(F.min("label").alias("_rc_label"))
    joined = df.join(lookup, F.col(column) == F.col("_rc_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_rc_label"), F.col(column))).drop("_rc_code", "_rc_label")
