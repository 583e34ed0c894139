"""The whole flash-release job: every report table of a quarterly release, written once.

Each report is an independent lazy plan over the landed sources; each is
written as its own parquet table under the run's folder.  The job returns an
index of what was written: one row per report table and area with its row
count, read back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import bulletin_plans, reports, sheet_plans


def release_reports(bulletin_files: DataFrame, sheet_cells: DataFrame, labelled: DataFrame) -> dict[str, DataFrame]:
    """Report name -> DataFrame with an ``area`` column (the league table covers all areas)."""
    flash = bulletin_plans.harmonize_flash(bulletin_files).withColumnRenamed("country", "area")
    league = reports.growth_league_table(labelled).withColumn("area", F.lit("all areas"))
    return {
        "headline_series": flash,
        "contributions": sheet_plans.contribution_table(sheet_cells),
        "decomposition": sheet_plans.decomposition_table(sheet_cells),
        "method_comparison": bulletin_plans.method_comparison(bulletin_files),
        "anchored_trend": bulletin_plans.anchored_trend(bulletin_files),
        "gdp_league_table": league,
    }


def build_release_tables(
    spark: SparkSession, folder: str, bulletin_files: DataFrame, sheet_cells: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Write every report table under ``folder`` and return ``(report, area, rows, path)``."""
    index = None
    for name, df in release_reports(bulletin_files, sheet_cells, labelled).items():
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts = (
            spark.read.parquet(path)
            .groupBy("area")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("report"), "area", "rows", F.lit(path).alias("path"))
        )
        index = counts if index is None else index.unionByName(counts)
    return index
