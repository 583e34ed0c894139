"""Whole builds: harmonise every landed source into the stored panels.

The quarterly build is five lazy branches under one ``unionByName``; nothing
is deduplicated across sources.  The annual build densifies one labelled SDMX
dataflow.  Both are written once, as headered CSV tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import recode_with_table
from quarry.operators.clean import fill_default
from quarry.operators.sets import union_sources
from quarry.plans import bulletin_plans, harmonize, sheet_plans

PANEL_ORDER = ["quarter", "country", "industry", "value", "variable"]

# A row label shaped like a quarter whose number is not 1-4.
_BAD_QUARTER = r"(\d{4} Q(?![1-4]\b)\d+|Q(?![1-4]\b)\d+ \d{4})"


def _checked_quarters(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """``rows``, failing the job where ``column`` holds an impossible quarter label."""
    message = F.concat(F.lit("impossible quarter label: "), F.regexp_extract(column, pattern, 0))
    bad = F.coalesce(F.col(column).rlike(pattern), F.lit(False))
    return rows.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def build_quarterly_panel(
    sdmx_coded: DataFrame, bulletin_files: DataFrame, sheet_cells: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Union of all harmonised sources as panel rows.

    Short variable codes are expanded to full names and an industry left
    empty by a source becomes Total.  A quarter label outside Q1-Q4 fails the
    job, whichever source it stands in.
    """
    bulletin_files = _checked_quarters(bulletin_files, "content", rf'(?m)^"?\s*{_BAD_QUARTER}\s*"?(,|\r?$)')
    sheet_cells = _checked_quarters(sheet_cells, "text", rf"^\s*{_BAD_QUARTER}\s*$")
    parts = [
        harmonize.harmonize_sdmx_gva(sdmx_coded, code_lists),
        harmonize.harmonize_sdmx_productivity(sdmx_coded, code_lists),
        sheet_plans.harmonize_division_gva(sheet_cells, code_lists),
        bulletin_plans.harmonize_flash(bulletin_files),
        sheet_plans.harmonize_sector_sheet(sheet_cells),
    ]
    union = union_sources(*[part.select(*PANEL_ORDER) for part in parts])
    variables = code_lists.where(F.col("list_name") == "variable").select("code", "label")
    named = recode_with_table(union, "variable", variables)
    return fill_default(named, industry="Total").select(*PANEL_ORDER)
