"""Plans over workbook cells: division GVA composites, sector sheets and release figures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import percent_label, sign_label
from quarry.functions.periods import label_to_period, period_to_quarter, trim_space
from quarry.operators.clean import drop_leading_rows
from quarry.operators.marks import flag_dominant, share_of_max
from quarry.operators.rank import rank_by_value
from quarry.operators.rebase import base_year_filter
from quarry.sources.workbooks import header_cells

# SIC 2007 section letters searched in the division sheet's header.
SECTION_LETTERS = tuple("ABCDEFGHIJKLMNOPQ")
# Header of the published whole-economy column of the division sheet.
TOTAL_HEADER = "A to T (excluding imputed rental)"
# Quarter whose composite mean must be usable (the composite's own reference year).
COMPOSITE_REFERENCE_YEAR = 2022

# Measures of the sector sheet and the panel variable each one is.
SECTOR_MEASURES = {
    "Real value-added output": "Gross Value Added",
    "Output per worker": "Output Per Worker",
    "Labor productivity": "Output Per Hour",
}


def _codes(code_lists: DataFrame, name: str) -> DataFrame:
    return code_lists.where(F.col("list_name") == name).select("code", "label")


def match_sheet_headers(cells: DataFrame, sheet: str = "Table_23", header_row: int = 5) -> DataFrame:
    """Per workbook and section letter, the header columns that mention it.

    A column matches letter X when its header contains 'Part of X'; when no
    column of the workbook does, any header containing X matches.
    """
    headers = header_cells(cells, sheet, header_row)
    letters = F.array(*[F.lit(x) for x in SECTION_LETTERS])
    pairs = headers.select("workbook_id", "col_no", "header", F.explode(letters).alias("letter"))
    part = F.col("header").contains(F.concat(F.lit("Part of "), F.col("letter")))
    # One header row per workbook: the window is bounded by the sheet's width.
    any_part = F.max(part.cast("int")).over(Window.partitionBy("workbook_id", "letter"))
    flagged = pairs.withColumn("_any_part", any_part)
    hit = F.when(F.col("_any_part") == 1, part).otherwise(F.col("header").contains(F.col("letter")))
    return flagged.where(hit).select("workbook_id", "letter", "col_no", "header")


def harmonize_division_gva(
    cells: DataFrame,
    code_lists: DataFrame,
    base_year: int = 2020,
    sheet: str = "Table_23",
    header_row: int = 5,
    first_data_row: int = 8,
) -> DataFrame:
    """Division workbooks to ten industry composites plus the published total, 2020 = 100.

    A composite is the unweighted sum of its member columns (headers equal to
    'X' or 'Part of X'; absent or text cells count 0).  Every column is divided
    by its own non-NULL base-year mean; a composite whose reference-year mean is
    zero or missing is NULL.  Rows with NULL values are left out.
    """
    series = _division_columns(_division_rows(cells, sheet, header_row, first_data_row), code_lists)
    one_column = Window.partitionBy("workbook_id", "column")
    mean_of = lambda year: F.avg(F.when(base_year_filter(year, "period", "P"), F.col("x"))).over(one_column)
    rows = series.withColumn("mean", mean_of(base_year)).withColumn("reference", mean_of(COMPOSITE_REFERENCE_YEAR))
    usable = F.when(F.col("composite"), F.coalesce(F.col("reference") != 0, F.lit(False))).otherwise(F.lit(True))
    valued = rows.where(usable).withColumn("value", F.try_divide(F.lit(100.0) * F.col("x"), F.col("mean"))).where("value is not null")
    labels = _codes(code_lists, "sic_label").groupBy(F.col("code").alias("column")).agg(F.min("label").alias("industry"))
    return valued.join(labels, "column", "left").select(
        period_to_quarter("period").alias("quarter"),
        F.col("area").alias("country"),
        F.coalesce("industry", "column").alias("industry"),
        "value",
        F.lit("Gross Value Added").alias("variable"),
    )


def harmonize_sector_sheet(
    cells: DataFrame,
    base_year: int = 2020,
    sheet: str = "Quarterly",
    header_row: int = 3,
    sector: str = "Business sector",
    units: str = "Index (2017=100)",
    measures: Mapping[str, str] = SECTOR_MEASURES,
) -> DataFrame:
    """Major-sector workbooks to business-sector GVA, output per worker and per hour, 2020 = 100.

    Rows are chosen by their Sector and Units text, measures are mapped to
    panel variables (others dropped), repeated rows of a measure are averaged,
    quarters with no value for any measure are dropped and each measure is
    divided by its non-NULL base-year mean (NULL when there is none or it is 0).
    Every kept quarter has a row for each variable, NULL if the workbook lacks it.
    """
    own = cells.where(F.col("sheet") == sheet)
    headers = own.where(F.col("row_no") == header_row).select("workbook_id", "col_no", F.col("text").alias("header"))
    body = own.where(F.col("row_no") > header_row).join(headers, ["workbook_id", "col_no"])
    period = label_to_period("header", layouts=("year_first",))
    text_under = lambda name: F.max(F.when(F.col("header") == name, F.col("text")))
    # A sheet row is bounded by the sheet's width, so it is gathered whole.
    rows = body.withColumn("period", period).groupBy("workbook_id", "area", "row_no").agg(
        text_under("Sector").alias("sector"),
        text_under("Measure").alias("measure"),
        text_under("Units").alias("units"),
        F.collect_list(F.when(F.col("period").isNotNull() & F.col("number").isNotNull(), F.struct("period", "number"))).alias("values"),
    )
    variable = F.try_element_at(F.create_map(*[F.lit(x) for pair in measures.items() for x in pair]), F.col("measure"))
    chosen = rows.where((F.col("sector") == sector) & (F.col("units") == units)).withColumn("variable", variable)
    names = list(dict.fromkeys(measures.values()))
    quarters = (
        chosen.select("workbook_id", "area", "variable", F.inline("values"))
        .where(F.col("variable").isNotNull())
        .groupBy("workbook_id", "area", "period")
        .agg(F.array(*[F.struct(F.lit(v).alias("variable"), F.avg(F.when(F.col("variable") == v, F.col("number"))).alias("x")) for v in names]).alias("means"))
    )
    series = quarters.select("workbook_id", "area", "period", F.inline("means"))
    one_measure = Window.partitionBy("workbook_id", "variable")
    m = F.avg(F.when(base_year_filter(base_year, "period", "P"), F.col("x"))).over(one_measure)
    value = F.when(m.isNull() | (m == 0), F.lit(None).cast("double")).otherwise(F.try_divide(F.lit(100.0) * F.col("x"), m))
    return series.select(
        period_to_quarter("period").alias("quarter"),
        F.col("area").alias("country"),
        F.lit("Total").alias("industry"),
        value.alias("value"),
        "variable",
    )


def _figure_rows(cells: DataFrame, sheet: str, header_row: int) -> DataFrame:
    """One row per sheet row after the header: column-1 text and the numbers and texts of columns 2-4."""
    body = cells.where((F.col("sheet") == sheet) & (F.col("row_no") > header_row))
    return body.groupBy("workbook_id", "area", "row_no").agg(
        F.max(F.when(F.col("col_no") == 1, F.col("text"))).alias("industry"),
        *[F.max(F.when(F.col("col_no") == c, F.col("number"))).alias(f"n{c}") for c in (2, 3, 4)],
        *[F.max(F.when(F.col("col_no") == c, F.col("text"))).alias(f"t{c}") for c in (2, 3, 4)],
    )


def contribution_table(cells: DataFrame, sheet: str = "Figure 6", header_row: int = 12) -> DataFrame:
    """Industry contributions to output-per-hour growth, per workbook, ranked from the lowest.

    Incomplete rows are dropped, then the first remaining row (the whole
    economy).  ``relative_size`` is the size over the workbook's largest, times
    0.9; ``label`` is the contribution as a one-decimal percentage.
    """
    rows = _figure_rows(cells, sheet, header_row)
    complete = rows.where(
        F.col("industry").isNotNull() & F.col("n2").isNotNull() & F.col("n3").isNotNull()
    ).select("workbook_id", "area", "row_no", "industry", F.col("n2").alias("contribution"), F.col("n3").alias("size"))
    kept = drop_leading_rows(complete, 1, ["row_no"], ["workbook_id"])
    sized = share_of_max(kept, "size", ["workbook_id"], 0.9, "relative_size")
    ranked = rank_by_value(sized, "contribution", ["workbook_id"], ascending=True, tiebreak=["row_no"])
    return ranked.select(
        "workbook_id",
        "area",
        "industry",
        "contribution",
        "size",
        F.col("position").cast("int"),
        sign_label("contribution").alias("sign"),
        "relative_size",
        percent_label("contribution", 1, is_fraction=True).alias("label"),
    )


def decomposition_table(cells: DataFrame, sheet: str = "Figure 7", header_row: int = 7, frac: float = 0.5) -> DataFrame:
    """Per-industry change in output per hour, GVA and hours as percentages, ranked by output per hour.

    ``dominant`` marks rows whose absolute output-per-hour change is at least
    ``frac`` of the workbook's largest.
    """
    rows = _figure_rows(cells, sheet, header_row).select(
        "workbook_id",
        "area",
        "row_no",
        "industry",
        (F.lit(100.0) * F.col("n2")).alias("oph_pct"),
        (F.lit(100.0) * F.col("n3")).alias("gva_pct"),
        (F.lit(100.0) * F.col("n4")).alias("hours_pct"),
    )
    flagged = flag_dominant(rows, "oph_pct", ["workbook_id"], frac, "dominant")
    ranked = rank_by_value(flagged, "oph_pct", ["workbook_id"], ascending=False, tiebreak=["row_no"])
    return ranked.select(
        "workbook_id",
        "area",
        "industry",
        "oph_pct",
        "gva_pct",
        "hours_pct",
        F.col("position").cast("int"),
        percent_label("oph_pct").alias("label"),
        "dominant",
    )


def _division_rows(cells: DataFrame, sheet: str = "Table_23", header_row: int = 5, first_row: int = 8) -> DataFrame:
    """One row per quarter row of each division workbook, its cells as ``(header, col_no, number)``.

    A sheet row is bounded by the sheet's width, so it is gathered whole.
    """
    own = cells.where(F.col("sheet") == sheet)
    headers = own.where(F.col("row_no") == header_row).select("workbook_id", "col_no", trim_space("text").alias("header"))
    body = own.where(F.col("row_no") >= first_row).join(headers, ["workbook_id", "col_no"], "left")
    first = F.col("col_no") == 1
    rows = body.groupBy("workbook_id", "row_no").agg(
        F.max(F.when(first, trim_space("text"))).alias("quarter_label"),
        F.max(F.when(first, F.col("area"))).alias("area"),
        F.collect_list(F.struct("header", "col_no", "number")).alias("cells"),
    )
    period = label_to_period("quarter_label", layouts=("year_first",))
    return rows.where(F.col("quarter_label").rlike(r"^\d{4} Q[1-4]$")).withColumn("period", period)


def _division_columns(rows: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The industry composites (``composite`` is true) and the published total of each row, as ``column`` and ``x``.

    A composite is the sum of its member columns; absent and text cells count 0.
    """
    names = F.concat("letters", F.transform("letters", lambda x: F.concat(F.lit("Part of "), x)))
    groups = _codes(code_lists, "sic_group").groupBy("label").agg(F.collect_set("code").alias("letters"))
    every_group = groups.agg(F.collect_list(F.struct("label", names.alias("names")))).scalar()

    def composite(group: Column) -> Column:
        members = F.filter("cells", lambda c: F.array_contains(group["names"], c["header"]))
        total = F.aggregate(members, F.lit(0.0), lambda s, c: s + F.coalesce(c["number"], F.lit(0.0)))
        return F.struct(group["label"].alias("column"), total.alias("x"), F.lit(True).alias("composite"))

    published = F.array_max(F.transform(F.filter("cells", lambda c: c["header"] == TOTAL_HEADER), lambda c: c["number"]))
    total = F.struct(F.lit(TOTAL_HEADER).alias("column"), published.alias("x"), F.lit(False).alias("composite"))
    columns = F.concat(F.transform("groups", composite), F.array(total))
    return rows.withColumn("groups", every_group).select("workbook_id", "row_no", "area", "period", F.inline(columns))


def sector_composites(cells: DataFrame, code_lists: DataFrame, reference_year: int = COMPOSITE_REFERENCE_YEAR) -> DataFrame:
    """Industry composites of each division workbook, their mean over ``reference_year`` being 100."""
    sums = _division_columns(_division_rows(cells), code_lists).where("composite")
    in_year = base_year_filter(reference_year, "period", "P")
    mean = F.avg(F.when(in_year, F.col("x"))).over(Window.partitionBy("workbook_id", "column"))
    return sums.withColumn("mean", mean).select(
        "workbook_id",
        "row_no",
        F.col("column").alias("composite"),
        "area",
        period_to_quarter("period").alias("quarter"),
        F.try_divide(100 * F.col("x"), F.col("mean")).alias("value"),
    )


def section_total_check(cells: DataFrame, sections: str = "ABCDEFGHIJKLMNOPQRST") -> DataFrame:
    """The sum of the sections against the published total, per quarter row of each division workbook.

    A section's parts are read if the workbook has any, else its whole, so
    nothing counts twice.  ``missing`` lists the sections without a column or
    with a column that lacks a number in the row.
    """
    # The column name that stands for each section in this workbook.
    parts = [F.concat(F.lit("Part of "), F.lit(x)) for x in sections]
    wanted = F.array(*[
        F.struct(F.lit(x).alias("letter"), F.when(F.array_contains("headers", part), part).otherwise(F.lit(x)).alias("header"))
        for x, part in zip(sections, parts)
    ])
    heads = cells.where((F.col("sheet") == "Table_23") & (F.col("row_no") == 5)).groupBy("workbook_id").agg(
        F.collect_list(trim_space("text")).alias("headers")
    )
    # A workbook without a header row lacks every section.
    headers = F.coalesce("headers", F.array().cast("array<string>"))
    rows = _division_rows(cells).join(heads, "workbook_id", "left").withColumn("headers", headers).withColumn("wanted", wanted)
    numbers = F.filter("cells", lambda c: c["number"].isNotNull())
    own = F.filter(numbers, lambda c: F.exists("wanted", lambda w: w["header"] == c["header"]))
    total = F.filter(F.array_sort(F.transform(numbers, lambda c: F.struct(c["col_no"], c["header"], c["number"]))), lambda c: c["header"] == TOTAL_HEADER)

    def lacking(w: Column) -> Column:
        columns = F.size(F.filter("headers", lambda h: h == w["header"]))
        return (columns == 0) | (F.size(F.filter("own", lambda c: c["header"] == w["header"])) < columns)

    summed = rows.withColumn("own", own).withColumn("published_total", F.get(total, 0)["number"])
    section_sum = F.when(F.size("own") > 0, F.aggregate("own", F.lit(0.0), lambda s, c: s + c["number"]))
    return summed.withColumn("section_sum", section_sum).select(
        "workbook_id",
        "row_no",
        "area",
        "quarter_label",
        "section_sum",
        "published_total",
        F.try_divide("section_sum", "published_total").alias("ratio"),
        F.array_join(F.transform(F.filter("wanted", lacking), lambda w: w["letter"]), "").alias("missing"),
    )
