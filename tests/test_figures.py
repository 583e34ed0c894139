"""Figures and checks worked out by hand, or by plain numpy, on rows made up for the test."""

import numpy as np
import pytest

from quarry.plans import figures, validate

PANEL = "quarter DOUBLE, country STRING, industry STRING, value DOUBLE, variable STRING"


def panel(spark, values, variable="Output Per Hour", country="UK"):
    return spark.createDataFrame([(float(q), country, "Total", v, variable) for q, v in values], PANEL)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_growth_drivers(spark):
    output = panel(spark, [(2020, 100.0), (2021, 110.0), (2021, 110.0), (2022, None), (2023, 5.0)], "Gross Value Added")
    hourly = panel(spark, [(2020, 50.0), (2020.25, 1.0), (2021, 40.0), (2021, 60.0), (2022, 3.0), (2023, 0.0)])
    # Hours go from 2 to 2.2.
    assert rows(figures.growth_drivers(output.unionByName(hourly))) == [("UK", "Total", 2021.0, "2021 Q1", 0.0, 10.0, -10.0)]


def test_dip_recovery(spark):
    fell = [(2007.75, 100.0), (2008, 90.0), (2008.5, 80.0), (2009, 80.0), (2009.25, None), (2009.5, 70.0), (2010, 100.0), (2011, 120.0)]
    rose = [(2019.75, 0.0), (2020, 5.0)]
    alone = [(2019.75, 10.0), (2021.25, 5.0)]
    made = panel(spark, fell).unionByName(panel(spark, rose, country="US")).unionByName(panel(spark, alone, country="FR"))
    name = ("Total", "Output Per Hour")
    assert rows(figures.dip_recovery(made)) == [
        (2007.75, "UK", *name, 100.0, 2008.5, 80.0, -20.0, 2010.0, 9),
        (2019.75, "US", *name, 0.0, 2020.0, 5.0, None, None, None),
    ]


def plain_trend(t, y):
    """Two-step Cochrane-Orcutt line through (t, y) by matrix least squares."""
    line = np.column_stack([np.ones_like(t), t])
    u = y - line @ np.linalg.lstsq(line, y, rcond=None)[0]
    now = np.flatnonzero(np.diff(t) == 0.25) + 1
    r = (u[now] @ u[now - 1]) / (u[now - 1] @ u[now - 1])
    return np.linalg.lstsq(line[now] - r * line[now - 1], y[now] - r * y[now - 1], rcond=None)[0]


def test_trend_gap_equals_plain_least_squares(spark):
    made = np.random.default_rng(1)
    t = np.delete(np.arange(2008, 2025, 0.25), [10, 11, 30])
    y = 80 + 0.9 * (t - 2008) + np.cumsum(made.normal(size=len(t))) * 0.5
    window = (t >= 2009) & (t < 2020)
    a, b = plain_trend(t[window], y[window])
    out = rows(figures.trend_gap(panel(spark, zip(t.tolist(), y.tolist()))).select("quarter", "value", "trend", "percent_of_trend"))
    later = t >= 2009
    expected = np.column_stack([t, y, a + b * t, 100 * y / (a + b * t)])[later]
    np.testing.assert_allclose(np.array(out), expected, rtol=1e-8)


@pytest.mark.parametrize("step", [0.0, 0.3])
def test_trend_of_a_straight_series_is_the_series(spark, step):
    made = panel(spark, [(2009 + i / 4, 100.1 + step * i) for i in range(60)])
    assert all(abs(r["percent_of_trend"] - 100) < 1e-6 for r in figures.trend_gap(made).collect())


def test_trend_needs_three_pairs_of_quarters(spark):
    made = panel(spark, [(2009, 1.0), (2009.25, 2.0), (2009.5, 4.0), (2010, 3.0), (2021, 5.0)])
    assert [(r["trend"], r["percent_of_trend"]) for r in figures.trend_gap(made).collect()] == [(None, None)] * 5


def test_recode_gaps(spark):
    coded = spark.createDataFrame(
        [("NAMQ_10_A10", "DE", "A", "B1G"), ("NAMQ_10_LP_ULC", "de", None, "D1"), ("NAMQ_10_LP_ULC", "de", None, "RLPR")],
        "structure_id STRING, geo STRING, nace_r2 STRING, na_item STRING",
    )
    labelled = spark.createDataFrame([("PDB_GR", "Germany"), ("PDB_GR", "Korea "), ("QNA_GROWTH", "Peru")], "structure_id STRING, reference_area STRING")
    lists = [("geo", "DE", "Germany"), ("geo", "FR", "France"), ("nace", "A", "Farms"), ("na_item", "RLPR", "x"), ("area_alias", "Korea", "South Korea"), ("sic_group", "C", "C")]
    codes = spark.createDataFrame(lists, "list_name STRING, code STRING, label STRING")
    assert rows(validate.recode_gaps(coded, labelled, codes)) == [
        ("area_alias", "Korea", "unused", 0),
        ("area_alias", "Korea ", "unmapped", 1),
        ("geo", "FR", "unused", 0),
        ("geo", "de", "unmapped", 2),
        ("na_item", "D1", "unmapped", 1),
    ]
