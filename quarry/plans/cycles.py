"""Growth over the recessions and expansions of each country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.periods import period_to_quarter
from quarry.plans.figures import SERIES, quarter_values, series_values


def cycle_phases(values: DataFrame, falls: int = 2) -> DataFrame:
    """Recessions and expansions of each country: ``country, phase, start, end`` as periods.

    They follow total gross value added.  A recession is a longest run of at least
    ``falls`` quarters below the calendar quarter before; it starts in the quarter
    before the first.  Expansions fill the time between, so neighbours share a quarter.
    """
    output = values.where("variable = 'Gross Value Added' AND industry = 'Total'").select("country", "period", "v")
    # One row per quarter of a country: the windows are bounded by the calendar.
    ordered = Window.partitionBy("country").orderBy("period")
    before = F.lag(F.struct("period", "v")).over(ordered)
    fall = (before["period"] == F.col("period") - 1) & (F.col("v") < before["v"])
    falling = output.withColumn("fall", fall).where("fall")
    # Quarters of one run have the same distance from their number.
    run = (F.col("period") - F.row_number().over(ordered)).alias("run")
    runs = falling.select("country", "period", run).groupBy("country", "run").agg((F.min("period") - 1).alias("start"), F.max("period").alias("end"))
    recessions = runs.where(F.col("end") - F.col("start") >= falls).groupBy("country").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("recessions"))
    span = output.groupBy("country").agg(F.min("period").alias("first"), F.max("period").alias("last")).join(recessions, "country", "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    span = span.withColumn("recessions", F.coalesce("recessions", none))
    between = F.arrays_zip(F.concat(F.array("first"), F.col("recessions.end")).alias("start"), F.concat(F.col("recessions.start"), F.array("last")).alias("end"))

    def named(phase: str, spans: Column) -> Column:
        return F.transform(spans, lambda own: F.struct(F.lit(phase).alias("phase"), own["start"].alias("start"), own["end"].alias("end")))

    phases = F.concat(named("recession", F.col("recessions")), named("expansion", F.col("between")))
    return span.withColumn("between", between).select("country", F.inline(phases)).where("start < end")


def growth_by_cycle_phase(panel: DataFrame) -> DataFrame:
    """Average quarterly growth in percent of every series in each phase of its own country.

    Only series with values above 0 in both end quarters have a rate.  Phases
    and series meet by country, in whose partition both already lie; a series
    is one row there, from which the values at a phase's two ends are taken.
    """
    values = quarter_values(panel, together=["country"])
    above = F.filter("values", lambda x: x["v"] > 0)
    series = series_values(panel, together=["country"]).select(*SERIES, F.map_from_entries(above).alias("values"))
    ends = {name: F.try_element_at("values", F.col(end)) for name, end in (("from", "start"), ("to", "end"))}
    both = series.join(cycle_phases(values), "country").withColumns(ends).where("`from` is not null and `to` is not null")
    rate = F.pow(F.col("to") / F.col("from"), 1 / (F.col("end") - F.col("start"))) - 1
    quarters = [period_to_quarter(c).alias(f"{c}_quarter") for c in ("start", "end")]
    return both.select("country", *quarters, "phase", "industry", "variable", (rate * 100).alias("growth"))
