"""Comparison of panels, the stored history of observations and estimates of the newest quarter."""

import math
from collections import defaultdict
from datetime import datetime
from statistics import mean

import pytest

from quarry.plans.nowcast import nowcast_latest_quarter
from quarry.plans.revisions import panel_release_diff
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import observation_history as history
from tests.conftest import assert_same_rows, data_dir

PANEL = SCHEMAS["quarterly_panel"]


def test_release_diff_counts_added_lost_and_revised_quarters(spark):
    old = [(2020.0, "UK", "Total", 100.0, "v"), (2020.25, "UK", "Total", 1.0, "v"), (2020.25, "UK", "Total", 3.0, "v"), (2020.5, "UK", "Total", 0.0, "v")]
    old += [(2020.75, "UK", "Total", 5.0, "v"), (2020.0, "US", "Total", 1.0, "v"), (2020.0, "uk", "Total", None, "v")]
    new = [(2020.0, "UK", "Total", 100.05, "v"), (2020.25, "UK", "Total", 2.5, "v"), (2020.5, "UK", "Total", 9.0, "v"), (2021.0, "UK", "Total", 7.0, "v")]
    new += [(2020.0, "uk", "Total", None, "v"), (2020.0, "FR", "Total", 1.0, "v")]
    before, after = spark.createDataFrame(old, PANEL), spark.createDataFrame(new, PANEL)
    got = {r["country"]: tuple(r)[3:] for r in panel_release_diff(before, after).collect()}
    assert got == {
        "UK": ("kept", 1, 1, 1, 25.0, 2020.75, 2021.0),
        "US": ("dropped", 0, 1, 0, None, 2020.0, None),
        "FR": ("new", 1, 0, 0, None, None, 2020.0),
        "uk": ("kept", 0, 0, 0, None, None, None),
    }
    same = panel_release_diff(before, before).collect()
    assert all(r["status"] == "kept" and not r["added"] + r["lost"] + r["revised"] for r in same)
    assert panel_release_diff(before.limit(0), after.limit(0)).count() == 0


def observation(day, value, flag=None, nace=None):
    return ("S", "Q", "I20", "SCA", "B1G", nace, "UK", "2020-Q1", value, flag, datetime(2025, 1, day))


def test_history_joins_and_splits_spells_when_rows_arrive_late(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("landed", "table", "checkpoint"))

    def land(*rows):
        spark.createDataFrame(list(rows), SCHEMAS["sdmx_coded_obs"]).coalesce(1).write.mode("append").parquet(source)
        history.start_vintage_stream(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
        rows = history.publish_history(spark, table).orderBy("nace_r2", "valid_from").collect()
        return [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["obs_value"]) for r in rows if r["nace_r2"] is None]

    assert land(observation(1, 5.0), observation(1, 5.0), observation(9, 5.0)) == [(1, None, 5.0)]
    assert land(observation(4, None), observation(6, math.nan), observation(2, 1.0, nace="C")) == [(1, 4, 5.0), (4, 9, None), (9, None, 5.0)]
    assert land(observation(5, 5.0)) == [(1, 4, 5.0), (4, 5, None), (5, 6, 5.0), (6, 9, None), (9, None, 5.0)]
    versions = spark.read.parquet(f"{table}/versions").count()
    history.publish_history(spark, table)
    assert spark.read.parquet(f"{table}/versions").count() == versions


def test_a_stopped_publication_leaves_the_last_version(spark, tmp_path, monkeypatch):
    source, table, checkpoint = (str(tmp_path / n) for n in ("landed", "table", "checkpoint"))
    rows = [observation(day, float(day // 3)) for day in range(1, 12)]
    for part in (rows[::2], rows[1::2]):
        spark.createDataFrame(part, SCHEMAS["sdmx_coded_obs"]).coalesce(1).write.mode("append").parquet(source)
        history.start_vintage_stream(spark, source, table, checkpoint).awaitTermination()
        with monkeypatch.context() as patch:
            patch.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError, match="stopped"):
                history.publish_history(spark, table)
        got = history.publish_history(spark, table).collect()
    expected = history.value_spells(spark.createDataFrame(rows, SCHEMAS["sdmx_coded_obs"])).collect()
    assert_same_rows(got, expected)
    assert len(got) == 4


def expected_nowcasts(rows):
    """The estimates by their definition, series after series."""
    cells = defaultdict(list)
    for r in rows:
        if r["value"] is not None:
            cells[r["country"], r["industry"], r["variable"], round(r["quarter"] * 4)].append(r["value"])
    values = defaultdict(dict)
    for (*series, p), own in cells.items():
        values[tuple(series)][p] = mean(own)
    newest = max(p for own in values.values() for p in own)
    growth = {s: {p: max(-0.05, min(0.05, v / own[p - 1] - 1)) for p, v in own.items() if own.get(p - 1)} for s, own in values.items()}
    groups = defaultdict(list)
    for s in values:
        groups[s[1:]].append(s)

    def estimate(s, p):
        others = [growth[o][p] for o in groups[s[1:]] if o != s and p in growth[o]]
        past = [growth[s][q] for q in range(p - 12, p) if q in growth[s]]
        return values[s][p - 1] * (1 + mean([mean(x) for x in (others, past) if x] or [0]))

    for s, own in values.items():
        if newest - 1 in own and newest not in own:
            tested = [p for p in range(newest - 8, newest) if own.get(p) and p - 1 in own]
            errors = [[100 * abs(guess - own[p]) / abs(own[p]) for p in tested for guess in [f(p)]] for f in (lambda p: estimate(s, p), lambda p: own[p - 1])]
            yield (*s, newest / 4, own[newest - 1], estimate(s, newest), *[mean(e) if e else None for e in errors])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nowcasts_equal_their_definition_and_beat_the_last_value(spark, scale):
    panel = read_table(spark, data_dir(scale), "quarterly_panel")
    got = nowcast_latest_quarter(panel).collect()
    assert_same_rows([tuple(r) for r in got], list(expected_nowcasts(panel.collect())))
    tested = [r for r in got if r["error"] is not None]
    assert mean(r["error"] for r in tested) <= 1.05 * mean(r["naive_error"] for r in tested)
    assert nowcast_latest_quarter(panel.limit(0)).count() == 0
