"""Runnable jobs: each reads the stored tables from a folder and returns one result.

A job is a function of ``(spark, tables_dir)``.  It reads the parquet tables
it needs from ``tables_dir`` (one ``<name>.parquet`` per table) with explicit
schemas and applies the library's operators with the parameters fixed below,
so the same job can be scheduled against any landing folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.growth import growth_by_era
from quarry.plans import build, cycles, figures, monitoring, nowcast, refresh, releases, revisions
from quarry.plans import bulletin_plans as bplans
from quarry.plans import dashboard as dash
from quarry.plans import harmonize as harm
from quarry.plans import reports as rep
from quarry.plans import sheet_plans as splans
from quarry.plans import validate as val
from quarry.plans.selection import Selection, parse_label
from quarry.sources import bulletins, panel_csv, storage, workbook_files, workbooks
from quarry.sources.sdmx import latest_vintage
from quarry.sources.tables import read_table, table_path
from quarry.streaming import observation_history as history
from quarry.streaming import sdmx_latest as sdmx_stream

# Named eras compared in releases: before COVID (2014 Q4 - 2019 Q1) and after (2021 Q2 - 2025 Q3).
COVID_ERAS = (("pre-COVID", "2014 Q4", "2019 Q1"), ("post-COVID", "2021 Q2", "2025 Q3"))

# The flagship selection: six large economies and the euro area, output per hour in
# total and manufacturing, quarter-on-quarter growth since 2015 on a 2020 base.
FLAGSHIP = Selection(
    countries=("UK", "US", "Germany", "France", "Italy", "Spain", "Euro Area"),
    variable="Output Per Hour",
    industries=("Total", "Manufacturing"),
    start="2015 Q1",
    end="2025 Q3",
    base_year=2020,
    view="qoq",
)

# Two sides of a comparison: hourly productivity growth against year-on-year
# growth of output per worker, with an overlap of countries.
COMPARE_FIRST = Selection(
    countries=("UK", "Germany", "France"), variable="Output Per Hour", start="2010 Q1", end="2025 Q3", view="qoq"
)
COMPARE_SECOND = Selection(
    countries=("Germany", "Italy", "Spain", "US"),
    variable="Output Per Worker",
    start="2010 Q1",
    end="2025 Q3",
    view="yoy",
    yoy_quarter=4,
)

# A selection whose country list holds members that are spelled differently from
# the panel ('UK ' with a space, 'uk') or absent from it.
MEMBER_CHECK = Selection(
    countries=("UK", "UK ", "uk", "Germany", "Narnia", "US", "Euro Area"),
    variable="Output Per Worker",
    industries=("Total",),
    start="2019 Q1",
    end="2025 Q3",
    view="level",
)

# GVA by industry, with a repeated industry to show that facets keep the first position.
FACETS = Selection(
    countries=("UK", "Germany", "France"),
    variable="Gross Value Added",
    industries=("Manufacturing", "Construction", "Total", "Manufacturing"),
    start="2012 Q1",
    end="2025 Q3",
    view="qoq",
)

# A long range so that the crisis and pandemic event quarters are shown.
EVENT_VIEW = Selection(
    countries=("UK", "US", "Germany"), variable="Output Per Hour", start="2005 Q1", end="2020 Q4", view="level"
)

ALIGN_COUNTRIES = ("UK", "Germany", "France", "Italy", "Euro Area")
ANNUAL_COUNTRIES = ("UK", "US", "Germany", "France", "Euro Area", "Japan")


def _q(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quarterly_panel")


def _a(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "annual_panel")


def query_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.query_quarterly(_q(spark, tables_dir), FLAGSHIP)


def dashboard_default_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.dashboard_default_view(_q(spark, tables_dir))


def query_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.query_annual(_a(spark, tables_dir), ANNUAL_COUNTRIES, 2000, 2024, base_year=2015)


def rebase_annual_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.rebase_annual_panel(_a(spark, tables_dir), 2015)


def compare_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.compare_selections(_q(spark, tables_dir), COMPARE_FIRST, COMPARE_SECOND)


def selection_members_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.selection_members_missing(spark, _q(spark, tables_dir), MEMBER_CHECK)


def facet_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.facet_by_industry(_q(spark, tables_dir), FACETS)


def align_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.align_measures(_q(spark, tables_dir), ALIGN_COUNTRIES, "2015 Q1", "2025 Q3", 2020)


def mark_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.mark_events(spark, _q(spark, tables_dir), EVENT_VIEW)


def selection_with_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.selection_with_events(_q(spark, tables_dir), Selection())


def comparison_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.comparison_members(_q(spark, tables_dir), COMPARE_FIRST, COMPARE_SECOND)


def growth_by_cycle_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycles.growth_by_cycle_phase(_q(spark, tables_dir))


def panel_dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.panel_dimension_values(_q(spark, tables_dir))


def panel_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.panel_period_bounds(_q(spark, tables_dir), _a(spark, tables_dir))


def country_menu_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.country_menu_order(_q(spark, tables_dir))


def rebase_quarterly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.rebase_quarterly_panel(_q(spark, tables_dir), 2020)


def rebase_panel_to_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.rebase_panel_to_quarter(_q(spark, tables_dir), "2007 Q1")


def base_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.base_year_means(_q(spark, tables_dir), 2020)


def growth_qoq_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.growth_qoq_panel(_q(spark, tables_dir))


def growth_yoy_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.growth_yoy_panel(_q(spark, tables_dir), 4)


def growth_by_era_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    eras = [(name, parse_label(a), parse_label(b)) for name, a, b in COVID_ERAS]
    g = growth_by_era(_q(spark, tables_dir), eras)
    return g.select("era", "quarter", "country", "industry", "variable", "growth")


def densify_quarterly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.densify_quarterly_panel(_q(spark, tables_dir))


def pivot_variables_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.pivot_variables_mean(_q(spark, tables_dir))


def rank_countries_by_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.rank_countries_by_growth(_q(spark, tables_dir), "2024 Q4", "Output Per Hour", "yoy")


def panel_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.panel_key_conflicts(_q(spark, tables_dir))


def annual_from_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.annual_from_quarterly(_q(spark, tables_dir))


# --- SDMX feeds and the annual build -------------------------------------------------


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def sdmx_latest_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_vintage(_t(spark, tables_dir, "sdmx_coded_obs"))


def harmonize_sdmx_gva(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harm.harmonize_sdmx_gva(_t(spark, tables_dir, "sdmx_coded_obs"), _t(spark, tables_dir, "code_lists"))


def harmonize_sdmx_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harm.harmonize_sdmx_productivity(_t(spark, tables_dir, "sdmx_coded_obs"), _t(spark, tables_dir, "code_lists"))


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harm.display_labels(_t(spark, tables_dir, "sdmx_coded_obs"), _t(spark, tables_dir, "code_lists"))


def growth_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.growth_league_table(_t(spark, tables_dir, "sdmx_labelled_obs"), "2025-Q3")


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.series_coverage(_q(spark, tables_dir))


def sdmx_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.sdmx_revisions(_t(spark, tables_dir, "sdmx_coded_obs"))


def parse_quarter_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.parse_quarter_labels(
        _t(spark, tables_dir, "sdmx_coded_obs"), _t(spark, tables_dir, "sdmx_labelled_obs"), _t(spark, tables_dir, "sheet_cells")
    )


# --- Flash-release bulletins ---------------------------------------------------------


def read_bulletin_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bulletins.read_bulletin_records(_t(spark, tables_dir, "bulletin_files"))


def harmonize_flash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bplans.harmonize_flash(_t(spark, tables_dir, "bulletin_files"))


def method_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bplans.method_comparison(_t(spark, tables_dir, "bulletin_files"))


def anchored_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bplans.anchored_trend(_t(spark, tables_dir, "bulletin_files"))


def bulletin_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bplans.bulletin_measures(_t(spark, tables_dir, "bulletin_files"))


def bulletin_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bplans.bulletin_revisions(_t(spark, tables_dir, "bulletin_files"))


# --- Workbook cells ------------------------------------------------------------------


def read_workbook_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The division sheet's quarter labels and the section columns A to T ('A', 'C:W').
    return workbooks.read_workbook_region(_t(spark, tables_dir, "sheet_cells"), "Table_23", 5, "A,C:W", 8)


def ingest_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every landed workbook file, written as a table; damaged files are set aside in a table of their own."""
    files = _t(spark, tables_dir, "workbook_files").select("file_id", "path", "content")
    cells, _ = workbook_files.ingest_workbook_files(files, storage.fresh_dir(spark, "workbook_cells"))
    return cells


def match_sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splans.match_sheet_headers(_t(spark, tables_dir, "sheet_cells"))


def harmonize_division_gva(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splans.harmonize_division_gva(_t(spark, tables_dir, "sheet_cells"), _t(spark, tables_dir, "code_lists"))


def harmonize_sector_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splans.harmonize_sector_sheet(_t(spark, tables_dir, "sheet_cells"))


def contribution_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splans.contribution_table(_t(spark, tables_dir, "sheet_cells"))


def decomposition_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splans.decomposition_table(_t(spark, tables_dir, "sheet_cells"))


# --- Writing, building, refreshing and streaming -------------------------------------

# The exported selection: hourly productivity growth of the flagship countries and
# two regions whose names are not ASCII.
EXPORT = Selection(
    countries=("UK", "Germany", "France", "Årdholm X000000", "Ćervik X000003"),
    variable="Output Per Hour",
    industries=("Total", "Manufacturing"),
    start="2018 Q1",
    end="2025 Q3",
    view="qoq",
)
SELECTION_CSV_SCHEMA = (
    "quarter_label STRING, quarter DOUBLE, country STRING, industry STRING, variable STRING, value DOUBLE, growth DOUBLE"
)


def write_panel_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = storage.fresh_dir(spark, "write_panel_csv")
    return panel_csv.export_panel_csv(_a(spark, tables_dir), folder, panel_csv.ANNUAL_CSV_SCHEMA, panel_csv.ANNUAL_HEADER)


def export_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = dash.query_quarterly(_q(spark, tables_dir), EXPORT)
    return panel_csv.export_panel_csv(rows, storage.fresh_dir(spark, "export_selection"), SELECTION_CSV_SCHEMA)


def build_annual_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = harm.build_annual_panel(_t(spark, tables_dir, "sdmx_labelled_obs"), _t(spark, tables_dir, "code_lists"))
    path = storage.fresh_dir(spark, "build_annual_panel")
    panel_csv.write_panel_csv(panel, path)
    return panel_csv.read_panel_csv(spark, path, panel_csv.ANNUAL_CSV_SCHEMA, multiline=True)


def build_quarterly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = build.build_quarterly_panel(
        _t(spark, tables_dir, "sdmx_coded_obs"),
        _t(spark, tables_dir, "bulletin_files"),
        _t(spark, tables_dir, "sheet_cells"),
        _t(spark, tables_dir, "code_lists"),
    )
    path = storage.fresh_dir(spark, "build_quarterly_panel")
    panel_csv.write_panel_csv(panel, path)
    return panel_csv.read_panel_csv(spark, path, panel_csv.QUARTERLY_CSV_SCHEMA, multiline=True)


def _stored_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of a table kept for one landing folder, at a stable place so that reruns continue it."""
    return storage.table_dir(spark, f"{name}-{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:12]}")


def refresh_quarterly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.refresh_quarterly_panel(
        spark,
        _stored_table(spark, tables_dir, "quarterly_panel"),
        _q(spark, tables_dir),
        _t(spark, tables_dir, "sdmx_coded_obs"),
        _t(spark, tables_dir, "bulletin_files"),
        _t(spark, tables_dir, "sheet_cells"),
        _t(spark, tables_dir, "code_lists"),
    )


# Micro-batches of SDMX observations between two snapshots of their table.
COMPACT_AFTER = 20


def stream_sdmx_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _stored_table(spark, tables_dir, "sdmx_latest")
    query = sdmx_stream.start_latest_vintage_stream(
        spark, table_path(tables_dir, "sdmx_coded_obs"), f"{folder}/table", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    sdmx_stream.compact_latest_table(spark, f"{folder}/table", after=COMPACT_AFTER)
    return sdmx_stream.read_latest_table(spark, f"{folder}/table")


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _stored_table(spark, tables_dir, "sdmx_history")
    history.start_vintage_stream(spark, table_path(tables_dir, "sdmx_coded_obs"), f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return history.publish_history(spark, f"{folder}/table")


def panel_release_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored panel against a build from everything landed, before that build replaces it."""
    sources = ("sdmx_coded_obs", "bulletin_files", "sheet_cells", "code_lists")
    return revisions.panel_release_diff(_q(spark, tables_dir), build.build_quarterly_panel(*[_t(spark, tables_dir, name) for name in sources]))


def build_release_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.build_release_tables(
        spark,
        storage.fresh_dir(spark, "build_release_tables"),
        _t(spark, tables_dir, "bulletin_files"),
        _t(spark, tables_dir, "sheet_cells"),
        _t(spark, tables_dir, "sdmx_labelled_obs"),
    )


# --- Release figures and annual selections ---------------------------------------------

# Two annual selections with different base years and some countries in common.
ANNUAL_FIRST = dash.AnnualSelection(("UK", "Germany", "France", "US"), 2000, 2024, 2015)
ANNUAL_SECOND = dash.AnnualSelection(("Germany", "Italy", "Spain", "US"), 2007, 2023, 2007)


def headline_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.headline_figures(_q(spark, tables_dir))


def growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.growth_drivers(_q(spark, tables_dir))


def dip_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.dip_recovery(_q(spark, tables_dir))


def trend_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.trend_gap(_q(spark, tables_dir))


def recode_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ("sdmx_coded_obs", "sdmx_labelled_obs", "code_lists")
    return val.recode_gaps(*[_t(spark, tables_dir, name) for name in tables])


def gdp_growth_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.gdp_growth_history(_t(spark, tables_dir, "sdmx_labelled_obs"))


def sector_composites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splans.sector_composites(_t(spark, tables_dir, "sheet_cells"), _t(spark, tables_dir, "code_lists"))


def section_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splans.section_total_check(_t(spark, tables_dir, "sheet_cells"))


def compare_annual_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.compare_annual_selections(_a(spark, tables_dir), ANNUAL_FIRST, ANNUAL_SECOND)


def export_annual_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = dash.query_annual(_a(spark, tables_dir), *ANNUAL_FIRST)
    return panel_csv.export_panel_csv(rows, storage.fresh_dir(spark, "export_annual_selection"), panel_csv.ANNUAL_CSV_SCHEMA)


# --- Checks and estimates around a release ---------------------------------------------


def industry_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.industry_contributions(_t(spark, tables_dir, "sdmx_coded_obs"))


def growth_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.growth_reliability(_t(spark, tables_dir, "sdmx_coded_obs"))


def nowcast_latest_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nowcast.nowcast_latest_quarter(_q(spark, tables_dir))


def unusual_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.unusual_jumps(_q(spark, tables_dir))


def landing_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = ("sdmx_coded_obs", "bulletin_files", "sheet_cells", "workbook_landings")
    return monitoring.landing_log(*[_t(spark, tables_dir, name) for name in sources])
