"""Plans over flash-release bulletins: panel rows, method comparison and anchored trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.periods import period_of_quarter, period_to_label, period_to_quarter, quarter_to_label
from quarry.operators.growth import growth_by_era
from quarry.plans.selection import parse_label
from quarry.sources.bulletins import FILE_COLUMNS, latest_release_files, parse_files, release_files, release_period

# Figures of a release and the panel variable each one measures.
FLASH_FIGURES = (("oph", "Output Per Hour"), ("opw", "Output Per Worker"))
METHOD_FIGURES = ("method_oph", "method_opw")
# Measures of the output-per-hour bulletin by field: GVA, hours, output per hour.
TREND_MEASURES = (("v1", "Gross Value Added"), ("v2", "Hours Worked"), ("v3", "Output Per Hour"))
# Measures of all bulletins: the figure and field that each one stands in.
MEASURES = {
    "gva": ("oph", "v1"),
    "hours": ("oph", "v2"),
    "oph": ("oph", "v3"),
    "oph_trend": ("oph", "v4"),
    "workers": ("opw", "v2"),
    "opw": ("opw", "v3"),
    "opw_trend": ("opw", "v4"),
    "lfs_oph": ("method_oph", "v1"),
    "rti_oph": ("method_oph", "v2"),
    "lfs_opw": ("method_opw", "v1"),
    "rti_opw": ("method_opw", "v2"),
}
# Eras compared by the method bulletins: before and after COVID.
METHOD_ERAS = (("pre-COVID", "2014 Q4", "2019 Q1"), ("post-COVID", "2021 Q2", "2025 Q3"))


def parsed_by_area(files: DataFrame) -> DataFrame:
    """Records of the chosen files, parsed once and hash-partitioned by area.

    Every later step of a bulletin plan is keyed by area (plus file, figure or
    quarter), so this one exchange serves all of them and each file is parsed
    once however many branches the plan has.
    """
    return parse_files(files, ("file_id", *FILE_COLUMNS[1:])).repartition("area")


def harmonize_flash(files: DataFrame, base_year: int = 2020) -> DataFrame:
    """Output per hour and per worker of each area's latest bulletins, 2020 = 100.

    Each measure is rebased on its own (NULL when its base-year mean is
    missing or zero) before the two files are paired, and only quarters
    present in both files of an area are kept.
    """
    figures = [f for f, _ in FLASH_FIGURES]
    recs = parsed_by_area(latest_release_files(files, figures)).where(F.col("is_data"))
    # Windows over one file's records (a series) and one quarter of an area (two files).
    series = Window.partitionBy("area", "figure")
    quarter = Window.partitionBy("area", "quarter")
    in_base = (F.col("quarter") >= F.lit(float(base_year))) & (F.col("quarter") < F.lit(float(base_year + 1)))
    m = F.avg(F.when(in_base, F.col("v3"))).over(series)
    both = (F.min("figure").over(quarter) == F.lit(figures[0])) & (F.max("figure").over(quarter) == F.lit(figures[1]))
    valued = recs.select(
        "area",
        "figure",
        "quarter",
        F.when(m.isNull() | (m == 0), F.lit(None).cast("double")).otherwise(F.try_divide(F.lit(100.0) * F.col("v3"), m)).alias("value"),
        both.alias("_both"),
    )
    variable = F.create_map(*[F.lit(x) for pair in FLASH_FIGURES for x in pair])
    return valued.where(F.col("_both")).select(
        "quarter",
        F.col("area").alias("country"),
        F.lit("Total").alias("industry"),
        "value",
        F.try_element_at(variable, F.col("figure")).alias("variable"),
    )


def method_comparison(files: DataFrame, eras: Sequence[tuple[str, str, str]] = METHOD_ERAS) -> DataFrame:
    """QoQ growth of the two measures of each method bulletin inside each era, no look-back.

    The measures are named by the file's header record: the last record
    before its first data record.
    """
    parsed = parsed_by_area(latest_release_files(files, METHOD_FIGURES))
    one_file = Window.partitionBy("area", "file_id")
    ordered = one_file.orderBy("record_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_data = parsed.withColumn("_first", F.min(F.when(F.col("is_data"), F.col("record_no"))).over(one_file))
    header = F.last(F.when(F.col("record_no") < F.col("_first"), F.struct("f2", "f3")), ignorenulls=True).over(ordered)
    with_heads = first_data.withColumn("_h", header).where(F.col("is_data"))
    measures = F.array(
        F.struct(F.col("_h.f2").alias("measure"), F.col("v1").alias("value")),
        F.struct(F.col("_h.f3").alias("measure"), F.col("v2").alias("value")),
    )
    long = with_heads.select("area", "figure", "quarter", F.inline(measures))
    spans = [(n, parse_label(a), parse_label(b)) for n, a, b in eras]
    g = growth_by_era(long, spans, keys=("area", "figure", "measure"))
    return g.select("area", "figure", "measure", "era", quarter_to_label("quarter").alias("quarter_label"), "growth")


def anchored_trend(
    files: DataFrame, anchor: str = "2007 Q1", start: str = "2007 Q1", end: str = "2025 Q3"
) -> DataFrame:
    """GVA, hours and output per hour of each area's latest bulletin indexed to the anchor quarter.

    A NULL or zero anchor value makes that measure NULL; a file without an
    anchor record fails the job.
    """
    # The added line end gives an empty file one record, so that it is checked too.
    latest = latest_release_files(files, ["oph"]).withColumn("content", F.concat("content", F.lit("\n")))
    recs = parsed_by_area(latest)
    at_anchor = period_of_quarter("quarter") == F.lit(parse_label(anchor))
    # Checked over all records of a file, so that one without any data record fails too.
    anchors = F.count(F.when(at_anchor, F.lit(1))).over(Window.partitionBy("area", "file_id"))
    missing = F.raise_error(F.concat(F.lit("bulletin without an anchor record: "), F.col("area"))).cast("boolean")
    recs = recs.withColumn("_anchors", anchors).where(F.when(F.col("_anchors") == 0, missing).otherwise(F.col("is_data")))
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(v).alias("x")) for v, name in TREND_MEASURES])
    long = recs.select("file_id", "area", "quarter", F.inline(measures))
    one_series = Window.partitionBy("area", "file_id", "measure")
    anchor_value = F.avg(F.when(at_anchor, F.col("x"))).over(one_series)
    unusable = anchor_value.isNull() | (anchor_value == 0)
    value = F.when(~unusable, F.try_divide(F.lit(100.0) * F.col("x"), anchor_value))
    valued = long.withColumn("value", value)
    kept = valued.where(
        (F.col("quarter") >= F.lit(parse_label(start) / 4.0)) & (F.col("quarter") <= F.lit(parse_label(end) / 4.0))
    )
    return kept.select("area", quarter_to_label("quarter").alias("quarter_label"), "measure", "value")


def bulletin_measures(files: DataFrame) -> DataFrame:
    """Everything that the latest bulletins publish about an area, side by side per quarter.

    Each figure is taken from its own latest release.  All figures are parsed in
    one pass and meet in one aggregate per area and quarter; quarters that no
    file has, between the first and the last, are there with NULLs.
    """
    order = F.struct(release_period(), F.col("landed_at"), F.col("file_id"))
    latest = files.where(F.col("figure").isin(*{figure for figure, _ in MEASURES.values()})).groupBy("area", "figure").agg(F.max_by("file_id", order).alias("file_id"))
    recs = parse_files(files.join(latest.select("file_id"), "file_id", "left_semi")).where("is_data")
    means = [F.avg(F.when(F.col("figure") == figure, F.col(field))).alias(name) for name, (figure, field) in MEASURES.items()]
    found = recs.groupBy("area", period_of_quarter("quarter").alias("found")).agg(*means)
    # One row per quarter of an area; each also stands for the empty quarters after it.
    following = F.lead("found").over(Window.partitionBy("area").orderBy("found"))
    last = found.withColumn("last", F.coalesce(following - 1, F.col("found")))
    filled = last.withColumn("period", F.explode(F.sequence("found", "last")))
    values = [F.when(F.col("period") == F.col("found"), F.col(name)).alias(name) for name in MEASURES]
    return filled.select("area", period_to_quarter("period").alias("quarter"), period_to_label("period").alias("quarter_label"), *values)


def bulletin_revisions(files: DataFrame, figures: Sequence[str] = ("oph", "opw")) -> DataFrame:
    """How each release revised the headline measure of earlier quarters.

    For every area, figure, release and quarter: the measure (the fourth
    field) in that release, the value the previous release of the same area
    and figure gave for the quarter, and the revision between them (NULL for
    the first release or when either value is NULL).  Copies of one release
    count once: the latest landed.
    """
    # Every release of an area is read, so records are shuffled by the window's own
    # key (area, figure, quarter) rather than by area alone: a window holds one
    # quarter of one figure across the area's releases.
    recs = parse_files(release_files(files, figures), ("file_id", *FILE_COLUMNS[1:])).where(F.col("is_data"))
    rows = recs.select("area", "figure", "release", release_period().alias("_r"), "quarter", F.col("v3").alias("value"))
    across = Window.partitionBy("area", "figure", "quarter").orderBy("_r")
    with_prev = rows.withColumn("previous_value", F.lag("value").over(across))
    return with_prev.select(
        "area",
        "figure",
        "release",
        quarter_to_label("quarter").alias("quarter_label"),
        "value",
        "previous_value",
        (F.col("value") - F.col("previous_value")).alias("revision"),
    )
