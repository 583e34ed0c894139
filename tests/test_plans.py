"""Physical plans: no Python evaluation, filters at the scan, a fixed number of shuffles."""

import re

import pytest

from quarry import jobs
from quarry.sources.sdmx import CODED_KEY
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs whose plans are inspected (the writing jobs run actions while they are built).
PLANNED = [
    "query_quarterly", "dashboard_default_view", "query_annual", "rebase_annual_panel", "compare_selections",
    "facet_by_industry", "align_measures", "panel_dimension_values", "panel_period_bounds", "country_menu_order",
    "rebase_quarterly_panel", "rebase_panel_to_quarter", "base_year_means", "growth_qoq_panel", "growth_yoy_panel",
    "growth_by_era_panel", "densify_quarterly_panel", "pivot_variables_mean", "rank_countries_by_growth",
    "panel_key_conflicts", "sdmx_latest_vintage", "harmonize_sdmx_gva", "harmonize_sdmx_productivity",
    "growth_league_table", "parse_quarter_labels", "read_bulletin_records", "harmonize_flash", "method_comparison",
    "anchored_trend", "read_workbook_region", "match_sheet_headers", "harmonize_division_gva", "harmonize_sector_sheet",
    "contribution_table", "decomposition_table", "series_coverage", "sdmx_revisions", "annual_from_quarterly",
    "bulletin_revisions",
]


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plans(spark, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")), capsys)
    assert not [n for n in PYTHON_NODES if n in text]


def test_selection_filters_reach_the_scan(spark, capsys):
    text = plan_text(jobs.query_quarterly(spark, data_dir("sf0.01")), capsys)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2
    for line in pushed:
        assert "In(country" in line and "EqualTo(variable,Output Per Hour)" in line and "In(industry" in line
    # The selection's widened range on one scan, the base year on the other.
    assert any("GreaterThanOrEqual(quarter,2014.75)" in line for line in pushed)
    assert any("GreaterThanOrEqual(quarter,2020.0)" in line and "LessThan(quarter,2021.0)" in line for line in pushed)


def test_growth_panel_shuffles_three_times(spark, capsys):
    # Compaction, the series window and the spread of copy chunks.
    text = plan_text(jobs.growth_qoq_panel(spark, data_dir("sf0.01")), capsys)
    tree = text.split("\n\n")[0]
    assert len(re.findall(r"\bExchange \(\d+\)", tree)) == 3
    assert len(re.findall(r"Scan parquet", tree)) == 1


def test_code_lists_are_broadcast(spark, capsys):
    text = plan_text(jobs.harmonize_sdmx_gva(spark, data_dir("sf0.01")), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


SERIES = ("country", "industry", "variable")

# The columns by which each job's shuffles deal rows out.
SHUFFLES = {
    "unusual_jumps": {(*SERIES, "_span"), SERIES, ("period", "industry", "variable")},
    "growth_qoq_panel": {(*SERIES, "_stretch"), SERIES, (*SERIES, "_chunk")},
    "panel_key_conflicts": {("quarter", *SERIES)},
    "pivot_variables_mean": {("quarter", "country", "industry")},
    "headline_figures": {(*SERIES, "_span"), SERIES},
    "series_coverage": {(*SERIES, "_span"), SERIES},
    "dip_recovery": {(*SERIES, "_span"), SERIES},
    "growth_by_cycle_phase": {(*SERIES, "_span"), ("country",)},
    "annual_from_quarterly": {("year", *SERIES)},
    "sdmx_revisions": {CODED_KEY},
}


def shuffled_by(df, capsys):
    found = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_text(df, capsys))
    return {tuple(re.findall(r"([A-Za-z_]\w*)#", columns)) for columns in found}


@pytest.mark.parametrize("name", SHUFFLES)
def test_rows_are_shuffled_by(spark, capsys, name):
    assert shuffled_by(getattr(jobs, name)(spark, data_dir("sf0.01")), capsys) == SHUFFLES[name]


def test_release_diff_groups_spans(spark, capsys):
    moves = shuffled_by(jobs.panel_release_diff(spark, data_dir("sf0.01")), capsys)
    assert (*SERIES, "_span") in moves and (*SERIES, "period") not in moves


@pytest.mark.parametrize("name", ["headline_figures", "dip_recovery"])
def test_series_are_gathered_from_spans(spark, capsys, name):
    # A row per quarter, with the series' names in each, would fill a task's memory.
    assert "inline(" not in plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")), capsys)
