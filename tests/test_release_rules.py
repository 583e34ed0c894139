"""Rules of landed releases, each on a few rows made up for the test with results worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry import jobs
from quarry.functions.numeric import coerce_numeric
from quarry.plans import build, bulletin_plans, dashboard, figures, refresh, sheet_plans
from quarry.sources import bulletins, panel_csv, sdmx
from tests.conftest import data_dir

FILES = "file_id BIGINT, path STRING, area STRING, figure STRING, release STRING, landed_at TIMESTAMP, content STRING"
CELLS = "workbook_id BIGINT, file_name STRING, area STRING, sheet STRING, row_no INT, col_no INT, text STRING, number DOUBLE"
PANEL = "quarter DOUBLE, country STRING, industry STRING, value DOUBLE, variable STRING"


def files(spark, *rows):
    """Bulletins given as (figure, release, {label: fourth field})."""
    made = []
    for i, (figure, release, values) in enumerate(rows):
        body = "".join(f'"{label}","1","2","{v}","4"\r\n' for label, v in values.items())
        made.append((i, f"f{i}", "UK", figure, release, datetime(2025, 1, 1 + i), '"Title"\r\n"Date","a","b","c","d"\r\n' + body))
    return spark.createDataFrame(made, FILES)


def cells(spark, sheet, grid):
    """One workbook; ``grid`` maps (row, column) to a text or a number."""
    rows = [(1, "b", "US", sheet, r, c, v if isinstance(v, str) else None, None if isinstance(v, str) else float(v)) for (r, c), v in grid.items()]
    return spark.createDataFrame(rows, CELLS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_quoted_note_may_be_very_long(spark):
    note = 'He said ""yes"", twice.\r\n' * 40_000
    landed = spark.createDataFrame([(1, "p", "UK", "oph", "2025 Q1", datetime(2025, 1, 1), f'"{note}"\r\n"2024 Q1","1","2","3","4"\r\n')], FILES)
    assert [(r["record_no"], r["quarter"], r["v3"]) for r in bulletins.read_bulletin_records(landed).collect()] == [(2, 2024.0, 3.0)]


def test_figures_of_different_releases_are_not_paired(spark):
    landed = files(spark, ("oph", "2025 Q2", {"2020 Q1": 50}), ("opw", "2025 Q2", {"2020 Q1": 40}), ("oph", "2025 Q3", {"2020 Q1": 60}))
    assert bulletin_plans.harmonize_flash(landed).count() == 0
    both = landed.unionByName(landed.where("figure = 'opw'").withColumn("release", F.lit("2025 Q3")).withColumn("file_id", F.lit(9)))
    assert bulletin_plans.harmonize_flash(both).count() == 2


@pytest.mark.parametrize("values", [{}, {"2020 Q1": 5}])
def test_a_bulletin_without_its_anchor_fails(spark, values):
    with pytest.raises(Exception, match="without an anchor record"):
        bulletin_plans.anchored_trend(files(spark, ("oph", "2025 Q1", values))).collect()


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["1.5", " -2 ", "3e2", ".5", "5d", "7f", "0x1p3", "Infinity", "NaN", "[x]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING").orderBy("i")
    assert [r[0] for r in df.select(coerce_numeric("t")).collect()] == [1.5, -2.0, 300.0, 0.5, *[None] * 8]


def test_an_impossible_quarter_fails_the_build(spark):
    empty = spark.createDataFrame([], "list_name STRING, code STRING, label STRING")
    observations = spark.createDataFrame([], "structure_id STRING, freq STRING, unit STRING, s_adj STRING, na_item STRING, nace_r2 STRING, geo STRING, time_period STRING, obs_value DOUBLE, obs_flag STRING, last_update TIMESTAMP")
    sheet = cells(spark, "Quarterly", {(3, 1): "Sector", (3, 5): "2024 Q4"})
    good = files(spark, ("oph", "2025 Q1", {"2024 Q4": 1}), ("opw", "2025 Q1", {"2024 Q4": 1}))
    assert build.build_quarterly_panel(observations, good, sheet, empty).count() == 2
    for landed, book in ((files(spark, ("oph", "2025 Q1", {"2024 Q5": 1})), sheet), (good, cells(spark, "Quarterly", {(3, 1): "Q0 2024"}))):
        with pytest.raises(Exception, match="impossible quarter label"):
            build.build_quarterly_panel(observations, landed, book, empty).collect()


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    panel = spark.createDataFrame([(2020, "", 1.0, " a "), (2021, None, None, 'b,"\nc')], panel_csv.ANNUAL_CSV_SCHEMA)
    back = panel_csv.export_panel_csv(panel, str(tmp_path / "out"), panel_csv.ANNUAL_CSV_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(panel.collect(), key=str)
    written = back.agg(*panel_csv._sums(back.columns)).first().asDict()
    panel_csv.check_rows(panel.orderBy("year"), written, "panel")
    for other in (back.unionByName(back), back.withColumn("value", F.lit(2.0)), back.limit(0)):
        with pytest.raises(AssertionError):
            panel_csv.check_rows(other, written, "panel")


def test_files_of_one_folder_may_order_their_columns_differently(spark, tmp_path):
    coded = spark.createDataFrame([("NAMQ", "DE", "2001-Q1", 1.5)], "structure_id STRING, geo STRING, time_period STRING, obs_value DOUBLE")
    labelled = spark.createDataFrame([("QNA", "DEU", "Germany ", "2001-Q1", 2.5, "A")], "structure_id STRING, ref_area STRING, reference_area STRING, time_period STRING, obs_value DOUBLE, obs_status STRING")
    headers = {c: h for h, c in sdmx.LABELLED_HEADERS.items()}
    labelled = labelled.select(*[F.col(c).alias(headers[c]) for c in labelled.columns])
    for name, df in (("coded", coded), ("labelled", labelled)):
        for order in (df.columns, df.columns[::-1]):
            df.select(*order).write.mode("append").option("header", True).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / name))
    read = sdmx.read_sdmx_csv(spark, str(tmp_path / "coded"))
    assert rows(read.select("geo", "time_period", "obs_value")) == [("DE", "2001-Q1", 1.5)] * 2
    assert rows(sdmx.read_sdmx_labelled_csv(spark, str(tmp_path / "labelled"))) == [("QNA", "DEU", "Germany ", "2001-Q1", 2.5, "A")] * 2


def test_sector_sheet_has_a_row_for_every_measure(spark):
    grid = {(3, 1): "Sector", (3, 3): "Measure", (3, 4): "Units", (3, 5): "2020 Q1", (3, 6): "2020 Q2"}
    grid |= {(4, 1): "Business sector", (4, 3): "Labor productivity", (4, 4): "Index (2017=100)", (4, 5): 50, (4, 6): 150}
    out = sheet_plans.harmonize_sector_sheet(cells(spark, "Quarterly", grid)).select("quarter", "variable", "value")
    assert {(q, v): x for q, v, x in out.collect()} == {
        (q, v): x if v == "Output Per Hour" else None
        for q, x in ((2020.0, 50.0), (2020.25, 150.0))
        for v in ("Gross Value Added", "Output Per Worker", "Output Per Hour")
    }


DIVISION = {(5, 2): "Part of G", (5, 3): " Part of G ", (5, 4): "G", (5, 5): "H", (5, 6): "A to T (excluding imputed rental)"}
DIVISION |= {(8, 1): "2022 Q1", (8, 2): 1, (8, 3): 2, (8, 4): 100, (8, 5): 7, (8, 6): 20}
DIVISION |= {(9, 1): "2022 Q2 ", (9, 2): 3, (9, 5): "[x]", (9, 6): 0}


def test_section_total_check(spark):
    out = sheet_plans.section_total_check(cells(spark, "Table_23", DIVISION), "GHI").drop("workbook_id", "area")
    assert rows(out) == [(8, "2022 Q1", 10.0, 20.0, 0.5, "I"), (9, "2022 Q2", 3.0, 0.0, None, "GHI")]


def test_a_workbook_without_a_header_row_lacks_every_section(spark):
    out = sheet_plans.section_total_check(cells(spark, "Table_23", {k: v for k, v in DIVISION.items() if k[0] > 5}), "GHI")
    assert rows(out.drop("workbook_id", "area")) == [(8, "2022 Q1", None, None, None, "GHI"), (9, "2022 Q2", None, None, None, "GHI")]


def test_sector_composites(spark):
    codes = spark.createDataFrame([("sic_group", "G", "GH"), ("sic_group", "H", "GH"), ("sic_group", "H", "H")], "list_name STRING, code STRING, label STRING")
    out = sheet_plans.sector_composites(cells(spark, "Table_23", DIVISION), codes).select("row_no", "composite", F.round("value", 4))
    # GH is 110 and 3, with mean 56.5; H is 7 and 0, with mean 3.5.
    assert rows(out) == [(8, "GH", 194.6903), (8, "H", 200.0), (9, "GH", 5.3097), (9, "H", 0.0)]


def test_headline_figures(spark):
    values = {2019.0: 50.0, 2023.75: 80.0, 2024.5: 90.0, 2024.75: 100.0, 2025.0: None}
    panel = spark.createDataFrame([(q, "UK", "Total", v, "x") for q, v in values.items()] + [(2024.75, "UK", "Total", 120.0, "x"), (2020.0, "US", "Total", None, "x")], PANEL)
    assert rows(figures.headline_figures(panel)) == [("UK", "Total", "x", "2024 Q4", 2024.75, 110.0, 22.22, 37.5, 120.0)]


def test_gdp_growth_history(spark):
    row = ("QNA_GROWTH", "Q", "GBR", "United Kingdom", "B1GQ", "PC", "G1", "2025-Q3", 0.1)
    names = "structure_id STRING, freq STRING, ref_area STRING, reference_area STRING, measure STRING, unit_measure STRING, transformation STRING, time_period STRING, obs_value DOUBLE"
    observations = spark.createDataFrame([row, row, ("PDB_GR", *row[1:]), (*row[:7], "2025-Q1", None)], names)
    assert sorted(tuple(r) for r in figures.gdp_growth_history(observations, ["GBR"]).drop("growth").collect()) == [
        ("GBR", 2025.0, "2025 Q1", "United Kingdom"), ("GBR", 2025.5, "2025 Q3", "United Kingdom")]


def test_compare_annual_selections(spark):
    panel = spark.createDataFrame([(2020, c, v, "x") for c, v in (("UK", 5.0), ("US", 4.0), ("FR", None))], panel_csv.ANNUAL_CSV_SCHEMA)
    out = dashboard.compare_annual_selections(panel, dashboard.AnnualSelection(("UK", "FR")), dashboard.AnnualSelection(("FR", "US"), base_year=None))
    assert {(r["side"], r["country"]): (r["value"], r["on_both"]) for r in out.collect()} == {
        ("first", "UK"): (100.0, False), ("first", "FR"): (None, True), ("second", "FR"): (None, True), ("second", "US"): (4.0, False)}


def test_refreshing_in_steps_equals_refreshing_once(spark, tmp_path):
    """The second figure of a release, an equal publication time and a newer release without an earlier quarter land late."""
    stamp = datetime(2025, 1, 1)
    names = "structure_id STRING, freq STRING, unit STRING, s_adj STRING, na_item STRING, nace_r2 STRING, geo STRING, time_period STRING, obs_value DOUBLE, obs_flag STRING, last_update TIMESTAMP"
    gva = ("NAMQ_10_A10", "Q", "CLV_I20", "SCA", "B1G", "TOTAL", "UK", "2020-Q1", 90.0, None, stamp)
    hours = ("NAMQ_10_LP_ULC", "Q", "I20", "SCA", "RLPR_HW", None, "UK", "2020-Q1", 80.0, None, stamp)
    observations = spark.createDataFrame([gva, hours], names)
    landed = files(spark, ("oph", "2025 Q2", {"2020 Q1": 3}), ("opw", "2025 Q2", {"2020 Q1": 4}), ("oph", "2025 Q1", {"2019 Q4": 3}), ("opw", "2025 Q1", {"2019 Q4": 3}))
    sheet, codes = spark.createDataFrame([], CELLS), spark.createDataFrame([], "list_name STRING, code STRING, label STRING")
    seed = spark.createDataFrame([(2020.0, "UK", "Total", 1.0, "Output Per Hour"), (1999.0, "UK", "Total", 1.0, "old")], PANEL)
    steps = [(observations.limit(1), landed.where("file_id > 1")), (observations, landed.where("file_id > 0")), (observations, landed)]
    for parts in steps:
        stepped = refresh.refresh_quarterly_panel(spark, str(tmp_path / "steps"), seed, *parts, sheet, codes)
    once = refresh.refresh_quarterly_panel(spark, str(tmp_path / "once"), seed, *steps[-1], sheet, codes)
    assert sorted(map(str, stepped.collect())) == sorted(map(str, once.collect()))


@pytest.mark.parametrize("job", ["harmonize_division_gva", "harmonize_sector_sheet", "contribution_table", "decomposition_table", "sector_composites"])
def test_sheet_jobs_scan_their_cells_at_most_twice(spark, job):
    plan = getattr(jobs, job)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert 1 <= len([line for line in plan.splitlines() if "FileScan" in line and "sheet_cells" in line]) <= 2
