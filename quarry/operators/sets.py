"""Set operations over sources and selections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; absent columns become NULL and duplicates stay."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def members_missing(present: DataFrame, wanted: DataFrame, col: str) -> DataFrame:
    """Distinct members of ``wanted`` that ``present`` lacks (exact, case-sensitive match)."""
    return wanted.select(col).distinct().join(present.select(col).distinct(), col, "left_anti")
