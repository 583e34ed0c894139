"""Edge cases of the core operators on small frames built here."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.numeric import percent_label, round_half_even, sign_label
from quarry.functions.periods import is_quarter_label, label_to_period, period_to_label, quarter_to_label
from quarry.operators.copies import expand_copies
from quarry.operators.growth import growth_qoq, growth_yoy
from quarry.operators.rank import order_pinned_first
from quarry.operators.rebase import rebase_to_base_year, rebase_to_period
from quarry.operators.reshape import pivot_mean, to_long, to_wide
from quarry.plans import dashboard
from quarry.plans.selection import Selection

SCHEMA = "quarter DOUBLE, country STRING, industry STRING, variable STRING, value DOUBLE"


def panel(spark, points, country="UK"):
    return spark.createDataFrame([(q, country, "Total", "Output Per Hour", v) for q, v in points], SCHEMA)


def values(df, col="value"):
    return [r[col] for r in df.orderBy("quarter", F.col("value").asc_nulls_last()).collect()]


@pytest.mark.parametrize(
    "points, expected",
    [
        ([(2020.0, 40.0), (2020.25, 50.0), (2020.5, 50.0), (2020.75, 60.0), (2021.0, 55.0)], [80, 100, 100, 120, 110]),
        ([(2020.0, 20.0), (2020.25, None), (2021.0, 30.0)], [100, None, 150]),
        ([(2021.0, 7.0)], [7]),
        ([(2020.0, -5.0), (2020.25, 5.0), (2021.0, 9.0)], [-5, 5, 9]),
        ([(2020.0, None), (2021.0, 9.0)], [None, None]),
    ],
    ids=["plain", "partial-base", "no-base", "zero-base", "null-base"],
)
def test_rebase_guards(spark, points, expected):
    out = values(rebase_to_base_year(panel(spark, points), 2020))
    assert [None if v is None else pytest.approx(v) for v in out] == [None if e is None else pytest.approx(e) for e in expected]


GROWTH_POINTS = [(2020.0, 100.0), (2020.25, None), (2020.5, 110.0), (2021.0, 121.0)]


@pytest.mark.parametrize(
    "gaps, fill, expected",
    [("row", "ffill", [None, 0.0, 10.0, 10.0]), ("row", "none", [None, None, None, 10.0]), ("calendar", "ffill", [None, 0.0, 10.0, None])],
)
def test_growth_options(spark, gaps, fill, expected):
    out = growth_qoq(panel(spark, GROWTH_POINTS), gaps=gaps, fill=fill)
    assert [r["growth"] for r in out.orderBy("quarter").collect()] == expected


def test_zero_previous_gives_null(spark):
    out = growth_qoq(panel(spark, [(2020.0, 0.0), (2020.25, 5.0)]))
    assert values(out, "growth") == [None, None]


def test_copies_compare_with_themselves(spark):
    pts = [(2020.0, 100.0), (2020.25, 110.0), (2020.25, 110.0), (2020.25, 110.0), (2020.25, 120.0)]
    out = growth_qoq(panel(spark, pts))
    assert values(out, "growth") == [None, 10.0, 0.0, 0.0, 9.09]


def test_expand_copies_large_groups_are_split(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0)], "k STRING, n BIGINT")
    rows = [r["k"] for r in expand_copies(df, "n", chunk=2).collect()]
    assert sorted(rows) == ["a"] * 7 + ["b"]
    spread = expand_copies(df, "n", chunk=2, spread_by=["k"])
    assert sorted(r["k"] for r in spread.collect()) == ["a"] * 7 + ["b"]
    # The four chunks of the large group land in more than one partition (with
    # adaptive coalescing off, which would otherwise merge this tiny shuffle).
    from pyspark.sql.functions import spark_partition_id

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = spread.where("k = 'a'").select(spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1


def test_yoy_previous_kept_row_may_be_older(spark):
    pts = [(2018.75, 100.0), (2019.0, 1.0), (2020.75, 120.0)]
    out = growth_yoy(panel(spark, pts), 4)
    assert values(out, "growth") == [None, 20.0]


def test_rebase_to_anchor_nulls_series_without_anchor(spark):
    df = panel(spark, [(2007.0, 50.0), (2008.0, 75.0)]).unionByName(panel(spark, [(2008.0, 3.0)], "US"))
    out = {(r["country"], r["quarter"]): r["value"] for r in rebase_to_period(df, 2007 * 4).collect()}
    assert out == {("UK", 2007.0): 100.0, ("UK", 2008.0): 150.0, ("US", 2008.0): None}


def test_rounding_matches_numpy():
    import numpy as np

    assert float(np.round(0.125, 2)) == 0.12 and float(np.round(1.015, 2)) == 1.01


def test_rounding_and_labels(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (-0.04,), (-0.08,), (0.25,)], "x DOUBLE")
    rows = df.select(
        round_half_even("x", 2).alias("r2"),
        round_half_even("x", 1).alias("r1"),
        sign_label(round_half_even("x", 1)).alias("s"),
        percent_label("x").alias("p"),
    ).collect()
    assert [r["r2"] for r in rows] == [0.12, 1.01, -0.04, -0.08, 0.25]
    assert [(r["r1"], r["s"]) for r in rows[2:4]] == [(0.0, "Positive"), (-0.1, "Negative")]
    assert str(rows[2]["r1"]) == "0.0"
    assert [r["p"] for r in rows] == ["0.1%", "1.0%", "-0.0%", "-0.1%", "0.2%"]


def test_quarter_labels(spark):
    labels = ["1997 Q3", "Q3 1997", "1997-Q3", "1997 Q3 ", "1997 Q5", "1997 q3", None]
    df = spark.createDataFrame([(x,) for x in labels], "label STRING")
    rows = df.select(label_to_period("label").alias("p"), is_quarter_label("label").alias("ok")).collect()
    assert [r["p"] for r in rows] == [7990, 7990, 7990, 7990, None, None, None]
    assert [r["ok"] for r in rows] == [True, True, True, True, False, False, False]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=1000 * 4, max_value=9999 * 4 + 3))
def test_period_label_round_trip(spark, period):
    row = spark.range(1).select(
        period_to_label(F.lit(period)).alias("l"), label_to_period(period_to_label(F.lit(period))).alias("p"),
        quarter_to_label(F.lit(period / 4.0)).alias("lq"),
    ).collect()[0]
    assert row["p"] == period and row["l"] == row["lq"] == f"{period // 4} Q{period % 4 + 1}"


def test_duplicate_cells(spark):
    df = spark.createDataFrame([("k", "a", 1.0), ("k", "a", 3.0)], "id STRING, col STRING, v DOUBLE")
    assert pivot_mean(df, ["id"], "col", "v", ["a"]).collect()[0]["a"] == 2.0
    with pytest.raises(Exception, match="duplicate cell"):
        to_wide(df, ["id"], "col", "v", ["a"]).collect()


def test_wide_long_round_trip(spark):
    wide = spark.createDataFrame([("q1", 1.0, None), ("q2", 2.0, 5.0)], "q STRING, `a b` DOUBLE, c DOUBLE")
    long = to_long(wide, ["q"], ["a b", "c"], "var", "val")
    assert long.count() == 4
    back = to_wide(long, ["q"], "var", "val", ["a b", "c"])
    assert sorted(tuple(r) for r in back.collect()) == [("q1", 1.0, None), ("q2", 2.0, 5.0)]


def test_pinned_order(spark):
    df = spark.createDataFrame([(c,) for c in ["Austria", "US", "UK", "European Union", "Euro Area", "UK ", None]], "country STRING")
    rows = order_pinned_first(df, "country", ["UK", "US", "Euro Area", "European Union"]).orderBy("position").collect()
    assert [r["country"] for r in rows] == ["Euro Area", "European Union", "UK", "US", "Austria", "UK "]


def test_rebase_twice_equals_rebase_once(spark):
    pts = [(2019.0 + i / 4, 90.0 + 3 * i) for i in range(12)]
    df = panel(spark, pts)
    twice = values(rebase_to_base_year(rebase_to_base_year(df, 2019), 2021))
    once = values(rebase_to_base_year(df, 2021))
    assert twice == pytest.approx(once)


def test_results_do_not_depend_on_partitioning(spark):
    pts = [(2015.0 + i / 4, 80.0 + (i * 7) % 11) for i in range(40)] + [(2016.0, None), (2017.5, 85.0)]
    df = panel(spark, pts)
    sel = Selection(countries=("UK",), start="2016 Q1", end="2024 Q4", view="qoq")
    a = sorted(tuple(r) for r in dashboard.query_quarterly(df, sel).collect())
    b = sorted(tuple(r) for r in dashboard.query_quarterly(df.repartition(7), sel).collect())
    c = sorted(tuple(r) for r in dashboard.query_quarterly(df.orderBy(F.rand(3)).coalesce(1), sel).collect())
    assert a == b == c and a


def test_selection_with_empty_country_list(spark):
    df = panel(spark, [(2020.0, 1.0)])
    sel = Selection(countries=(), start="2020 Q1", end="2020 Q4")
    assert dashboard.query_quarterly(df, sel).count() == 0
    assert dashboard.selection_members_missing(spark, df, sel).count() == 0


def test_marks(spark):
    from quarry.operators.marks import flag_dominant, mark_provisional, share_of_max

    df = spark.createDataFrame([("w", "a", 2.0), ("w", "b", -4.0), ("w", "c", None), ("v", "d", 1.0)], "wb STRING, k STRING, x DOUBLE")
    sized = {r["k"]: r["relative_size"] for r in share_of_max(df, "x", ["wb"]).collect()}
    assert sized == {"a": 0.9, "b": -1.8, "c": None, "d": 0.9}
    dom = {r["k"]: r["dominant"] for r in flag_dominant(df, "x", ["wb"]).collect()}
    assert dom == {"a": True, "b": True, "c": False, "d": True}
    starred = [r["k"] for r in mark_provisional(df, "k", ["a", "d"]).collect()]
    assert sorted(starred) == ["a*", "b", "c", "d*"]


def test_normalize_labels_and_members(spark):
    from quarry.functions.periods import normalize_quarter_label
    from quarry.operators.sets import members_missing, union_sources

    df = spark.createDataFrame([("Q3 1997",), ("1997-Q3",), (" 1997 Q3 ",), ("junk",)], "l STRING")
    assert [r[0] for r in df.select(normalize_quarter_label("l")).collect()] == ["1997 Q3"] * 3 + ["junk"]
    a = spark.createDataFrame([("UK",), ("US",)], "country STRING")
    b = spark.createDataFrame([("US",), ("uk",), ("uk",)], "country STRING")
    assert [r[0] for r in members_missing(a, b, "country").collect()] == ["uk"]
    both = union_sources(a, b.withColumn("extra", F.lit(True)))
    assert both.count() == 5 and both.where("extra IS NULL").count() == 2


def test_worked_values(spark):
    from quarry.operators.growth import growth_in_range

    # Index levels of one invented series, shaped like a productivity bulletin.
    pts = [(2020.0, 130.3), (2020.25, 127.0), (2020.5, 137.9), (2020.75, 131.2),
           (2024.5, 132.2), (2025.0, 133.7), (2025.25, 132.8), (2025.5, 133.7)]
    df = panel(spark, pts)
    rebased = {r["quarter"]: r["value"] for r in rebase_to_base_year(df, 2020).collect()}
    assert rebased[2025.5] == pytest.approx(101.595745, abs=1e-6)
    qoq = {r["quarter"]: r["growth"] for r in growth_in_range(df, 2025 * 4 + 1, 2025 * 4 + 2, "qoq").collect()}
    assert qoq == {2025.25: -0.67, 2025.5: 0.68}
    yoy = {r["quarter"]: r["growth"] for r in growth_in_range(df, 2025 * 4 + 2, 2025 * 4 + 2, "yoy", 3).collect()}
    assert yoy == {2025.5: 1.13}
    levels = (("GVA", 132.4, 166.2), ("Hours", 107.3, 124.3), ("OPH", 123.4, 133.7))
    anchored = spark.createDataFrame(
        [row for m, v0, v1 in levels for row in ((2007.0, "UK", "Total", m, v0), (2025.5, "UK", "Total", m, v1))],
        "quarter DOUBLE, country STRING, industry STRING, variable STRING, value DOUBLE",
    )
    out = {r["variable"]: r["value"] for r in rebase_to_period(anchored, 2007 * 4).where("quarter = 2025.5").collect()}
    assert out == pytest.approx({"GVA": 125.528701, "Hours": 115.843430, "OPH": 108.346840}, abs=1e-6)
