"""Refresh and streaming jobs: reruns and restarts reach the same table."""

import random

import pytest
from pyspark.sql import functions as F

from quarry import jobs
from quarry.plans import build, harmonize, refresh, sheet_plans, bulletin_plans
from quarry.sources.sdmx import latest_vintage
from quarry.sources.tables import read_table
from quarry.streaming import sdmx_latest
from tests.conftest import assert_same_rows, data_dir


def tables(spark, scale="sf0.01"):
    d = data_dir(scale)
    return {n: read_table(spark, d, n) for n in ["quarterly_panel", "sdmx_coded_obs", "bulletin_files", "sheet_cells", "code_lists"]}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_build_is_the_union_of_its_sources(spark):
    t = tables(spark)
    built = build.build_quarterly_panel(t["sdmx_coded_obs"], t["bulletin_files"], t["sheet_cells"], t["code_lists"])
    parts = [
        harmonize.harmonize_sdmx_gva(t["sdmx_coded_obs"], t["code_lists"]),
        harmonize.harmonize_sdmx_productivity(t["sdmx_coded_obs"], t["code_lists"]),
        sheet_plans.harmonize_division_gva(t["sheet_cells"], t["code_lists"]),
        bulletin_plans.harmonize_flash(t["bulletin_files"]),
        sheet_plans.harmonize_sector_sheet(t["sheet_cells"]),
    ]
    expected = [r for p in parts for r in rows(p.select(*build.PANEL_ORDER))]
    assert_same_rows(rows(built), expected)
    assert built.where(F.col("industry").isNull() | F.col("country").isNull() | F.col("variable").isNull()).count() == 0


def test_merge_replaces_every_row_of_a_key(spark):
    target = spark.createDataFrame(
        [(2020.0, "UK", "Total", 1.0, "v"), (2020.0, "UK", "Total", 2.0, "v"), (2020.0, "US", "Total", 3.0, "v"), (2020.0, "US", "Total", 3.0, "v")],
        "quarter DOUBLE, country STRING, industry STRING, value DOUBLE, variable STRING",
    )
    new = spark.createDataFrame([(2020.0, "UK", "Total", 9.0, "v")], target.schema)
    out = sorted(rows(refresh.merge_by_key(target, new)))
    assert out == [(2020.0, "UK", "Total", 9.0, "v"), (2020.0, "US", "Total", 3.0, "v"), (2020.0, "US", "Total", 3.0, "v")]


def test_refresh_rerun_and_restart(spark, tmp_path, monkeypatch):
    t = tables(spark)
    early_files = t["bulletin_files"].where(F.col("release") != "2025 Q3")
    args = (t["quarterly_panel"], t["sdmx_coded_obs"], early_files, t["sheet_cells"], t["code_lists"])

    one = str(tmp_path / "uninterrupted")
    refresh.refresh_quarterly_panel(spark, one, *args)
    full_args = (t["quarterly_panel"], t["sdmx_coded_obs"], t["bulletin_files"], t["sheet_cells"], t["code_lists"])
    expected = rows(refresh.refresh_quarterly_panel(spark, one, *full_args))
    # A rerun with nothing newly landed changes nothing.
    assert_same_rows(rows(refresh.refresh_quarterly_panel(spark, one, *full_args)), expected)

    two = str(tmp_path / "stopped")
    refresh.refresh_quarterly_panel(spark, two, *args)
    real_create = spark.createDataFrame

    def stop_before_commit(data, schema=None, *a, **k):
        if schema == refresh.LOG_SCHEMA:
            raise RuntimeError("stopped")
        return real_create(data, schema, *a, **k)

    monkeypatch.setattr(spark, "createDataFrame", stop_before_commit)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_quarterly_panel(spark, two, *full_args)
    monkeypatch.undo()
    assert_same_rows(rows(refresh.refresh_quarterly_panel(spark, two, *full_args)), expected)


def stored_parts(folder):
    return {p.name for p in (folder / "rows").iterdir()}


def test_refresh_notices_every_change_and_updates_only_its_countries(spark, tmp_path, monkeypatch):
    t = tables(spark, "sf0.001")
    names = ("quarterly_panel", "sdmx_coded_obs", "bulletin_files", "sheet_cells", "code_lists")
    monkeypatch.setattr(refresh, "MOST_PARTS", 2)
    table = tmp_path / "steps"
    refresh.refresh_quarterly_panel(spark, str(table), *[t[n] for n in names])
    german = F.col("country") == "Germany"
    corrected = {"quarterly_panel": t["quarterly_panel"].withColumn("value", F.when(german, F.col("value") + 1).otherwise(F.col("value")))}
    # A withdrawn country, a renamed one, a revised extract of equal length, and one workbook fewer.
    others = {
        "quarterly_panel": t["quarterly_panel"].where(~german),
        "code_lists": t["code_lists"].withColumn("label", F.when(F.col("code") == "FR", "Frankreich").otherwise(F.col("label"))),
        "sdmx_coded_obs": t["sdmx_coded_obs"].withColumn("obs_value", F.when(F.col("geo") == "IT", F.col("obs_value") * 2).otherwise(F.col("obs_value"))),
        "sheet_cells": t["sheet_cells"].where("workbook_id > 0"),
    }
    for change, countries in ((corrected, 1), (others, None)):
        before = stored_parts(table)
        inputs = [(t | change)[n] for n in names]
        got = rows(refresh.refresh_quarterly_panel(spark, str(table), *inputs))
        assert_same_rows(got, rows(refresh.merge_by_key(inputs[0], build.build_quarterly_panel(*inputs[1:]))))
        if countries:
            (new,) = stored_parts(table) - before
            assert spark.read.parquet(str(table / "rows" / new)).select("country").distinct().count() == countries
    before = stored_parts(table)
    refresh.refresh_quarterly_panel(spark, str(table), *inputs)
    assert stored_parts(table) == before


def test_stream_restart_neither_loses_nor_doubles(spark, tmp_path):
    obs = read_table(spark, data_dir("sf0.01"), "sdmx_coded_obs")
    landing = tmp_path / "landing"
    # Land the extracts in shuffled order across several files; half of them arrive first.
    shuffled = obs.withColumn("_part", (F.rand(11) * 6).cast("int"))
    for part in range(6):
        shuffled.where(F.col("_part") == part).drop("_part").write.parquet(str(landing / f"batch={part}"))
    watch = str(tmp_path / "watched")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def copy(parts):
        for part in parts:
            spark.read.parquet(str(landing / f"batch={part}")).write.mode("errorifexists").parquet(f"{watch}/f{part}")

    copy([3, 0, 5])
    sdmx_latest.start_latest_vintage_stream(spark, f"{watch}/*", table, checkpoint, max_files_per_trigger=1).awaitTermination()
    # Fold the first batches into a snapshot, then let more batches arrive.
    assert sdmx_latest.compact_latest_table(spark, table)
    copy([1, 4, 2])
    sdmx_latest.start_latest_vintage_stream(spark, f"{watch}/*", table, checkpoint, max_files_per_trigger=2).awaitTermination()
    # Restarting with nothing new adds nothing.
    sdmx_latest.start_latest_vintage_stream(spark, f"{watch}/*", table, checkpoint).awaitTermination()
    expected = rows(latest_vintage(obs))
    assert_same_rows(rows(sdmx_latest.read_latest_table(spark, table)), expected)
    sdmx_latest.compact_latest_table(spark, table)
    assert_same_rows(rows(sdmx_latest.read_latest_table(spark, table)), expected)


def test_stream_job_continues_where_it_stopped(spark, tmp_path):
    obs = read_table(spark, data_dir("sf0.001"), "sdmx_coded_obs")
    landing = str(tmp_path / "sdmx_coded_obs.parquet")
    early = F.pmod(F.xxhash64("geo", "last_update"), F.lit(2)) == 0
    obs.where(early).write.parquet(landing)
    assert_same_rows(rows(jobs.stream_sdmx_latest(spark, str(tmp_path))), rows(latest_vintage(obs.where(early))))
    obs.where(~early).write.mode("append").parquet(landing)
    assert_same_rows(rows(jobs.stream_sdmx_latest(spark, str(tmp_path))), rows(latest_vintage(obs)))
    # Nothing new has landed: no batch is added.
    assert_same_rows(rows(jobs.stream_sdmx_latest(spark, str(tmp_path))), rows(latest_vintage(obs)))
    updates = spark.read.parquet(f"{jobs._stored_table(spark, str(tmp_path), 'sdmx_latest')}/table/updates")
    assert updates.select("batch_id").distinct().count() == 2


def test_first_refresh_is_seed_merged_with_full_build(spark, tmp_path):
    t = tables(spark, "odd")
    args = (t["quarterly_panel"], t["sdmx_coded_obs"], t["bulletin_files"], t["sheet_cells"], t["code_lists"])
    got = rows(refresh.refresh_quarterly_panel(spark, str(tmp_path / "panel"), *args))
    built = build.build_quarterly_panel(t["sdmx_coded_obs"], t["bulletin_files"], t["sheet_cells"], t["code_lists"])
    seed = [tuple(r) for r in t["quarterly_panel"].select(*build.PANEL_ORDER).collect()]
    new = rows(built)
    new_keys = {(q, c, i, v) for q, c, i, _, v in new}
    expected = [r for r in seed if (r[0], r[1], r[2], r[4]) not in new_keys] + new
    assert_same_rows(got, expected)


def test_refresh_builds_the_new_rows_once(spark, tmp_path, monkeypatch):
    # Made-up sources: a build that gives other keys each time it is read.
    t = tables(spark, "sf0.001")
    drawn = F.udf(lambda n: 2000.0 + random.SystemRandom().randrange(500), "double").asNondeterministic()
    total = [F.lit("UK").alias("country"), F.lit("Total").alias("industry")]
    seed = spark.range(500).select((F.col("id") + 2000.0).alias("quarter"), *total, F.lit(1.0).alias("value"), F.lit("v").alias("variable"))
    new = spark.range(1).select(drawn("id").alias("quarter"), *total, F.lit(2.0).alias("value"), F.lit("v").alias("variable"))
    monkeypatch.setattr(refresh, "build_quarterly_panel", lambda *sources: new)
    got = refresh.refresh_quarterly_panel(spark, str(tmp_path / "panel"), seed, t["sdmx_coded_obs"], t["bulletin_files"], t["sheet_cells"], t["code_lists"])
    assert (got.count(), got.select("quarter").distinct().count()) == (500, 500)
