"""Release report tables: contributions, decomposition, eras, anchored trends, league tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import round_half_even, sign_label
from quarry.operators.marks import mark_provisional
from quarry.operators.rank import rank_by_value

# Areas whose latest growth figure is provisional by default.
DEFAULT_PROVISIONAL = ("Canada", "Germany")


def growth_league_table(
    labelled: DataFrame,
    quarter: str = "2025-Q3",
    provisional: Sequence[str] = DEFAULT_PROVISIONAL,
    structure_id: str = "QNA_GROWTH",
) -> DataFrame:
    """One quarter's published GDP growth by area, ranked from lowest to highest.

    Growth is rounded half-even to one decimal and signed by the rounded value;
    provisional areas are starred.  Exact repeated rows count once.
    """
    rows = (
        labelled.where((F.col("structure_id") == structure_id) & (F.col("time_period") == quarter))
        .select("reference_area", F.col("obs_value").alias("raw_growth"))
        .distinct()
    )
    growth = round_half_even("raw_growth", 1)
    ranked = rank_by_value(rows, "raw_growth", ascending=True, tiebreak=["reference_area"])
    starred = mark_provisional(ranked.withColumn("country", F.col("reference_area")), "country", provisional)
    return starred.select(
        "country",
        "raw_growth",
        growth.alias("growth"),
        sign_label(growth).alias("sign"),
        F.col("position").cast("int"),
    )
