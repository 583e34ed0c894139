"""Small projections, recodes, column specs, joins and rankings on frames built here."""

from pyspark.sql import functions as F

from quarry.functions.numeric import coerce_numeric, scale_and_round
from quarry.functions.text import recode, recode_with_table
from quarry.operators.clean import (
    drop_incomplete,
    drop_leading_rows,
    fill_default,
    filter_dimensions,
    filter_period_range,
    filter_quarter_of_year,
    select_columns_like,
    select_rename,
    tag_constants,
)
from quarry.operators.rank import rank_by_value
from quarry.sources.workbooks import column_number, parse_columns, read_workbook_region


def test_projections_and_filters(spark):
    df = spark.createDataFrame(
        [("1997 Q1", 1997.0, "UK", None), ("1997 Q4", 1997.75, "US", "Total"), ("1998 Q4", 1998.75, "UK ", "C")],
        "`Date label` STRING, quarter DOUBLE, country STRING, industry STRING",
    )
    renamed = select_rename(df, {"Date label": "label", "country": "area"})
    assert renamed.columns == ["label", "area"]
    tagged = tag_constants(df, variable="Output Per Hour")
    assert {r["variable"] for r in tagged.collect()} == {"Output Per Hour"}
    assert filter_period_range(df, 1997.5, None).count() == 2
    assert filter_dimensions(df, country=["UK"]).count() == 1
    assert filter_dimensions(df, country=[]).count() == 0
    assert [r["quarter"] for r in filter_quarter_of_year(df, 4).orderBy("quarter").collect()] == [1997.75, 1998.75]
    assert drop_incomplete(df).count() == 2
    assert [r["industry"] for r in fill_default(df, industry="Total").orderBy("quarter").collect()] == ["Total", "Total", "C"]
    assert select_columns_like(df, "Part of", "count") == ["country"]


def test_drop_leading_rows_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "g STRING, r INT")
    kept = sorted(tuple(r) for r in drop_leading_rows(df, 1, ["r"], ["g"]).collect())
    assert kept == [("a", 2), ("a", 3)]


def test_recodes_and_numbers(spark):
    df = spark.createDataFrame([("EL", "Financial (x) activities", " 12.5 "), ("XX", "None", "N.A."), (None, "", "[x]")], "geo STRING, label STRING, raw STRING")
    out = df.select(
        recode("geo", {"EL": "Greece"}).alias("country"),
        coerce_numeric("raw").alias("v"),
        scale_and_round(F.lit(0.01234), 100.0, 2).alias("pct"),
    ).collect()
    assert [r["country"] for r in out] == ["Greece", "XX", None]
    assert [r["v"] for r in out] == [12.5, None, None]
    assert out[0]["pct"] == 1.23
    codes = spark.createDataFrame([("EL", "Greece"), ("EL", "Hellas")], "code STRING, label STRING")
    table = recode_with_table(df.select("geo"), "geo", codes, "country")
    assert sorted((r["geo"] or "", r["country"] or "") for r in table.collect()) == [("", ""), ("EL", "Greece"), ("XX", "XX")]


def test_column_specs():
    assert column_number("A") == 1 and column_number("Z") == 26 and column_number("AA") == 27 and column_number("LF") == 318
    assert parse_columns("A,C,D, GW:LF") == [(1, 1), (3, 3), (4, 4), (205, 318)]
    assert parse_columns([1, "3:5"]) == [(1, 1), (3, 5)]


def test_workbook_region(spark):
    # A made-up sheet: a header row 2 with one numeric header cell, and two workbooks.
    cells = spark.createDataFrame(
        [
            (1, "a.xlsx", "UK", "S", 2, 1, "Date", None),
            (1, "a.xlsx", "UK", "S", 2, 2, None, 2020.0),
            (1, "a.xlsx", "UK", "S", 3, 1, "2020 Q1", None),
            (1, "a.xlsx", "UK", "S", 3, 2, None, 5.0),
            (1, "a.xlsx", "UK", "S", 3, 3, None, 9.0),
            (2, "b.xlsx", "US", "S", 3, 1, "2020 Q2", None),
            (2, "b.xlsx", "US", "Other", 3, 1, "x", None),
        ],
        "workbook_id BIGINT, file_name STRING, area STRING, sheet STRING, row_no INT, col_no INT, text STRING, number DOUBLE",
    )
    rows = sorted(tuple(r) for r in read_workbook_region(cells, "S", 2, "A:B").collect())
    assert rows == [
        (1, "a.xlsx", "UK", 3, 1, "Date", "2020 Q1", None),
        (1, "a.xlsx", "UK", 3, 2, None, None, 5.0),
        (2, "b.xlsx", "US", 3, 1, None, "2020 Q2", None),
    ]


def test_ranks_put_missing_values_last(spark):
    a = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, None)], "period INT, x DOUBLE")
    ranked = {r["period"]: r["position"] for r in rank_by_value(a, "x", ascending=False, tiebreak=["period"]).collect()}
    assert ranked == {2: 1, 1: 2, 3: 3}


def test_global_position_across_partitions(spark):
    from quarry.operators.rank import global_position

    df = spark.range(5000).select(
        (F.col("id") * 7919 % 1000).alias("score"), F.col("id").cast("string").alias("name")
    )
    order = [F.col("score").desc(), F.col("name").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = global_position(df, order).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = sorted(((r["score"], r["name"]) for r in out), key=lambda t: (-t[0], t[1]))
    by_position = [(r["score"], r["name"]) for r in sorted(out, key=lambda r: r["position"])]
    assert [r["position"] for r in sorted(out, key=lambda r: r["position"])] == list(range(1, 5001))
    assert by_position == expected


def test_invalid_sdmx_quarter_fails_the_job(spark):
    import datetime

    import pytest

    from quarry.plans.harmonize import harmonize_sdmx_gva
    from quarry.sources.tables import SCHEMAS

    stamp = datetime.datetime(2025, 1, 1)
    # A made-up extract: one valid observation and one with quarter 5.
    obs = spark.createDataFrame(
        [
            ("NAMQ_10_A10", "Q", "CLV_I20", "SCA", "B1G", "C", "DE", "2001-Q1", 99.0, None, stamp),
            ("NAMQ_10_A10", "Q", "CLV_I20", "SCA", "B1G", "C", "DE", "2001-Q5", 98.0, None, stamp),
        ],
        SCHEMAS["sdmx_coded_obs"],
    )
    codes = spark.createDataFrame([("geo", "DE", "Germany"), ("nace", "C", "Manufacturing")], SCHEMAS["code_lists"])
    with pytest.raises(Exception, match="invalid quarter label"):
        harmonize_sdmx_gva(obs, codes).collect()
    ok = harmonize_sdmx_gva(obs.where("time_period = '2001-Q1'"), codes).collect()
    assert [tuple(r) for r in ok] == [(2001.0, "Germany", "Manufacturing", 99.0, "Gross Value Added")]


def test_copies_of_a_row_take_consecutive_positions(spark):
    from quarry.operators.rank import global_position

    made = spark.createDataFrame([("b", None), ("a", 1), ("c", 2)], "k STRING, v INT")
    hot = made.where("k = 'b'").crossJoin(spark.range(70_000)).drop("id")
    out = global_position(made.unionByName(hot), [F.col("k").asc()]).groupBy("k", "v").agg(F.min("position"), F.max("position"), F.countDistinct("position"))
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 1, 1, 1), ("b", None, 2, 70_002, 70_001), ("c", 2, 70_003, 70_003, 1)]
