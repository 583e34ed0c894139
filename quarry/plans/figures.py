"""Figures behind a release's text and charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import clear_negative_zero, round_half_even
from quarry.functions.periods import label_to_period, period_of_quarter, period_to_label, period_to_quarter
from quarry.operators.spans import quarter_lists, quarter_means
from quarry.plans.selection import parse_label

SERIES = ("country", "industry", "variable")


def percent_change(new: Column, old: Column) -> Column:
    """Change from ``old`` to ``new`` in percent, two decimals; NULL when either is missing or ``old`` is 0."""
    return round_half_even((F.try_divide(new, old) - 1) * 100, 2)


def quarter_values(panel: DataFrame, together: Sequence[str] = SERIES) -> DataFrame:
    """One row per series and ``period`` with the mean ``v`` of the quarter's non-NULL values.

    Rows equal in ``together`` lie in one partition: those of a series, unless
    a caller needs whole countries.
    """
    valued = panel.where(F.col("value").isNotNull())
    return quarter_means(valued, SERIES, period_of_quarter("quarter"), {"v": F.col("value")}, together=together).where("v is not null")


def series_values(panel: DataFrame, together: Sequence[str] = SERIES) -> DataFrame:
    """One row per series with ``values``: the rows of :func:`quarter_values` as ``(period, v)``, in order."""
    return quarter_lists(panel.where(F.col("value").isNotNull()), SERIES, period_of_quarter("quarter"), F.col("value"), together)


def headline_figures(panel: DataFrame, base_year: int = 2019) -> DataFrame:
    """Each series' latest quarter against the quarter before, the year before and the base-year average.

    A quarter's value is the mean of its non-NULL values.  Quarters are found by
    the calendar: a quarter without a value gives no change.  Series without
    any value are left out.
    """
    in_base = F.filter("values", lambda x: F.floor(x["period"] / 4) == base_year)
    last = series_values(panel).select(
        *SERIES,
        F.element_at("values", -1)["period"].alias("last"),
        F.try_divide(F.aggregate(in_base, F.lit(0.0), lambda total, x: total + x["v"]), F.size(in_base)).alias("base"),
        F.map_from_entries("values").alias("values"),
    )
    at = lambda back: F.try_element_at("values", F.col("last") - back)
    return last.select(
        *SERIES,
        period_to_label("last").alias("quarter_label"),
        period_to_quarter("last").alias("quarter"),
        at(0).alias("value"),
        percent_change(at(0), at(1)).alias("qoq"),
        percent_change(at(0), at(4)).alias("yoy"),
        percent_change(at(0), F.col("base")).alias("vs_base"),
    )


def gdp_growth_history(observations: DataFrame, areas: Sequence[str] | None = None) -> DataFrame:
    """Published quarterly GDP growth of each area over time, as published."""
    kept = {"structure_id": "QNA_GROWTH", "freq": "Q", "measure": "B1GQ", "unit_measure": "PC", "transformation": "G1"}
    rows = observations
    for column, value in kept.items():
        rows = rows.where(F.col(column) == value)
    if areas is not None:
        rows = rows.where(F.col("ref_area").isin(*areas))
    period = label_to_period("time_period")
    return rows.groupBy("ref_area", period.alias("period")).agg(F.first("reference_area").alias("country"), F.first("obs_value").alias("growth")).select(
        "ref_area", period_to_quarter("period").alias("quarter"), period_to_label("period").alias("quarter_label"), "country", "growth"
    )


def growth_drivers(panel: DataFrame) -> DataFrame:
    """Yearly growth of output per hour next to its parts, output and hours worked, per country and industry.

    Hours are output over output per hour.  Their growth has its sign reversed,
    so that a fall in hours shows as a gain in productivity.  A quarter counts
    when both measures exist and are not 0, in it and in the same quarter of
    the year before.
    """
    mean_of = lambda variable: F.avg(F.when(F.col("variable") == variable, F.col("value")))
    quarters = (
        panel.where(F.col("variable").isin("Gross Value Added", "Output Per Hour"))
        .groupBy("country", "industry", period_of_quarter("quarter").alias("period"))
        .agg(mean_of("Gross Value Added").alias("gva"), mean_of("Output Per Hour").alias("oph"))
        .where("gva <> 0 and oph <> 0")
    )
    year_before = Window.partitionBy("country", "industry").orderBy("period").rangeBetween(-4, -4)
    both = quarters.withColumn("old", F.first(F.struct("gva", "oph")).over(year_before)).where("old is not null")
    hours, old_hours = F.col("gva") / F.col("oph"), F.col("old.gva") / F.col("old.oph")
    return both.select(
        "country",
        "industry",
        period_to_quarter("period").alias("quarter"),
        period_to_label("period").alias("quarter_label"),
        percent_change(F.col("oph"), F.col("old.oph")).alias("oph_growth"),
        percent_change(F.col("gva"), F.col("old.gva")).alias("gva_growth"),
        clear_negative_zero(-percent_change(hours, old_hours)).alias("hours_reversed"),
    )


# The financial crisis and the pandemic: last quarter before each dip, and its end.
DIPS = (("2007 Q4", "2009 Q2"), ("2019 Q4", "2021 Q1"))


def dip_recovery(panel: DataFrame, dips: Sequence[tuple[str, str]] = DIPS) -> DataFrame:
    """Depth of each dip in every series, and the quarters it took to regain the level at its start.

    A series has a row for a dip if it has a value at the start and another
    one up to the end.  ``recovered`` may lie beyond the end; it is NULL for a
    series that never fell below the start or has not come back.
    """
    spans = [F.struct(F.lit(parse_label(a)).alias("start"), F.lit(parse_label(b)).alias("end")) for a, b in dips]
    # A series holds one value per calendar quarter, so its list stays short.
    series = series_values(panel)
    at_start = F.filter("values", lambda x: x["period"] == F.col("dip.start"))
    during = F.filter("values", lambda x: (x["period"] > F.col("dip.start")) & (x["period"] <= F.col("dip.end")))
    back = F.filter("values", lambda x: (x["period"] > F.col("low.period")) & (x["v"] >= F.col("start_value")))
    rows = (
        series.withColumn("dip", F.explode(F.array(*spans)))
        .withColumn("start_value", F.get(at_start, F.lit(0))["v"])
        .withColumn("low", F.array_min(F.transform(during, lambda x: F.struct(x["v"].alias("v"), x["period"].alias("period")))))
        .where("start_value is not null and low is not null")
        .withColumn("back", F.when(F.col("low.v") < F.col("start_value"), F.get(back, F.lit(0))["period"]))
    )
    return rows.select(
        period_to_quarter("dip.start").alias("dip_start"),
        *SERIES,
        "start_value",
        period_to_quarter("low.period").alias("low_quarter"),
        F.col("low.v").alias("low_value"),
        percent_change(F.col("low.v"), F.col("start_value")).alias("change"),
        period_to_quarter("back").alias("recovered"),
        (F.col("back") - F.col("dip.start")).cast("int").alias("quarters_taken"),
    )


def trend_gap(panel: DataFrame, start: str = "2009 Q1", end: str = "2019 Q4") -> DataFrame:
    """Every series from ``start`` on against its straight trend between ``start`` and ``end``.

    The trend allows for errors that carry over from one quarter to the next
    (two-step Cochrane-Orcutt): a least-squares line gives residuals, their
    correlation ``r`` with the quarter before is taken out of the values, and
    a second line through what is left gives the trend.  It needs three pairs
    of consecutive quarters, and is NULL without them.
    """
    first, last = parse_label(start), parse_label(end)
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("period").rangeBetween(-1, -1)
    t, r = F.col("t"), F.col("r")
    pair = F.col("u").isNotNull() & F.col("u_before").isNotNull()
    of_pairs = lambda c: F.sum(F.when(pair, c)).over(series)
    # Residuals this small against the values are rounding errors of a straight line.
    noise = 1e-24 * of_pairs(F.col("y_before") ** 2)
    squares = of_pairs(F.col("u_before") ** 2)
    rest = F.when(pair & (of_pairs(F.lit(1)) >= 3), F.col("y") - r * F.col("y_before"))
    rows = (
        quarter_values(panel)
        .where(F.col("period") >= first)
        .withColumn("t", (F.col("period") - first).cast("double"))
        .withColumn("y", F.when(F.col("period") <= last, F.col("v")))
        .withColumn("u", F.col("y") - F.regr_intercept("y", "t").over(series) - F.regr_slope("y", "t").over(series) * t)
        .withColumn("u_before", F.first("u").over(before))
        .withColumn("y_before", F.first("y").over(before))
        .withColumn("r", F.when(squares > noise, of_pairs(F.col("u") * F.col("u_before")) / squares).otherwise(0.0))
        .withColumn("rest", rest)
        .withColumn("slope", F.try_divide(F.regr_slope("rest", "t").over(series), 1 - r))
        .withColumn("level", F.try_divide(F.regr_intercept("rest", "t").over(series) - r * F.col("slope"), 1 - r))
        .withColumn("trend", F.col("level") + F.col("slope") * t)
    )
    return rows.select(
        *SERIES,
        period_to_quarter("period").alias("quarter"),
        F.col("v").alias("value"),
        "trend",
        F.try_divide(100 * F.col("v"), F.col("trend")).alias("percent_of_trend"),
    )


def industry_contributions(coded: DataFrame) -> DataFrame:
    """Percentage points that each industry adds to the yearly growth of gross value added, per country.

    Growth comes from volumes, and an industry's weight from its share in
    current prices a year before.  Manufacturing is part of industry as a whole,
    and both have rows.  Industries without growth or share are left out.
    """
    kept = coded.where("structure_id = 'NAMQ_10_A10' and freq = 'Q' and na_item = 'B1G' and s_adj = 'SCA' and nace_r2 is not null")
    latest = lambda unit: F.max_by("obs_value", F.when(F.col("unit") == unit, F.col("last_update")))
    values = (
        kept.where(F.col("unit").isin("CLV_I20", "CP_MEUR"))
        .groupBy("geo", "nace_r2", label_to_period("time_period").alias("period"))
        .agg(latest("CLV_I20").alias("v"), latest("CP_MEUR").alias("p"))
        .where("period is not null")
    )
    # All windows share one shuffle by country, which holds a row per industry and quarter.
    own = Window.partitionBy("geo", "nace_r2").orderBy("period").rangeBetween(-4, -4)
    country = Window.partitionBy("geo").orderBy("period")
    total = lambda column, back: F.max(F.when(F.col("nace_r2") == "TOTAL", F.col(column))).over(country.rangeBetween(-back, -back))
    growth = lambda new, old: (F.try_divide(new, old) - 1) * 100
    rows = values.repartition("geo").select(
        "geo",
        "nace_r2",
        period_to_quarter("period").alias("quarter"),
        growth(F.col("v"), F.first("v").over(own)).alias("growth"),
        F.try_divide(F.first("p").over(own), total("p", 4)).alias("share"),
        growth(total("v", 0), total("v", 4)).alias("total_growth"),
    )
    return rows.where("nace_r2 <> 'TOTAL' and growth is not null and share is not null").select(
        "geo", "nace_r2", "quarter", "growth", "share", (F.col("share") * F.col("growth")).alias("contribution"), "total_growth"
    )
