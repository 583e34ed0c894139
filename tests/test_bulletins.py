"""Bulletin parsing and plans checked against a plain-Python reading of the same files."""

import csv
import io
import re
from collections import defaultdict

import pytest

from quarry.plans import bulletin_plans
from quarry.sources.bulletins import read_bulletin_records
from quarry.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

LABEL = re.compile(r"^(?:(\d{4}) Q([1-4])|Q([1-4]) (\d{4}))$")


def label_quarter(text):
    m = LABEL.match(text.strip()) if text is not None else None
    if not m:
        return None
    if m.group(1):
        return int(m.group(1)) + (int(m.group(2)) - 1) / 4
    return int(m.group(4)) + (int(m.group(3)) - 1) / 4


def number(text):
    if text is None:
        return None
    t = text.strip()
    if t in ("", "[x]", "N.A."):
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    return None if v != v else v


def python_records(files):
    out = []
    for f in files:
        for i, rec in enumerate(csv.reader(io.StringIO(f["content"], newline="")), start=1):
            if not rec:
                continue
            q = label_quarter(rec[0])
            if q is None:
                continue
            vals = [number(rec[j]) if j < len(rec) else None for j in range(1, 5)]
            out.append((f["file_id"], f["area"], f["figure"], f["release"], i, rec[0], q, *vals))
    return out


def latest_files(files, figures):
    best = {}
    for f in files:
        if f["figure"] not in figures:
            continue
        y, q = f["release"].split(" Q")
        key = (int(y) * 4 + int(q), f["landed_at"], f["file_id"])
        k = (f["area"], f["figure"])
        if k not in best or key > best[k][0]:
            best[k] = (key, f)
    return [v[1] for v in best.values()]


def growth(v, p):
    if v is None or p is None or p == 0:
        return None
    import numpy as np

    return float(np.rint((v / p - 1) * 100 * 100) / 100) + 0.0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark):
    df = read_table(spark, data_dir(request.param), "bulletin_files")
    return df, [r.asDict() for r in df.collect()]


def test_records_match_python_csv(landed):
    df, files = landed
    actual = [tuple(r) for r in read_bulletin_records(df).collect()]
    assert_same_rows(actual, python_records(files))


def test_harmonize_flash_matches_python(landed):
    df, files = landed
    recs = python_records(latest_files(files, {"oph", "opw"}))
    series = defaultdict(list)
    for r in recs:
        series[(r[1], r[2])].append((r[6], r[9]))
    expected = []
    names = {"oph": "Output Per Hour", "opw": "Output Per Worker"}
    for area in {a for a, _ in series}:
        qs = {f: {q for q, _ in series[(area, f)]} for f in names}
        shared = qs["oph"] & qs["opw"]
        for f, var in names.items():
            base = [v for q, v in series[(area, f)] if 2020 <= q < 2021 and v is not None]
            m = sum(base) / len(base) if base else None
            for q, v in series[(area, f)]:
                if q in shared:
                    val = None if (m is None or m == 0 or v is None) else 100.0 * v / m
                    expected.append((q, area, "Total", val, var))
    actual = [tuple(r) for r in bulletin_plans.harmonize_flash(df).collect()]
    assert_same_rows(actual, expected)


def test_method_comparison_matches_python(landed):
    df, files = landed
    chosen = latest_files(files, {"method_oph", "method_opw"})
    eras = [("pre-COVID", 2014.75, 2019.0), ("post-COVID", 2021.25, 2025.5)]
    expected = []
    for f in chosen:
        rows = list(csv.reader(io.StringIO(f["content"], newline="")))
        first = next(i for i, r in enumerate(rows) if r and label_quarter(r[0]) is not None)
        header = rows[first - 1]
        data = [(label_quarter(r[0]), [number(r[j]) if j < len(r) else None for j in (1, 2)]) for r in rows if r and label_quarter(r[0]) is not None]
        for k in (0, 1):
            for era, lo, hi in eras:
                pts = sorted(((q, v[k]) for q, v in data if lo <= q <= hi), key=lambda t: (t[0], t[1] is None, t[1] or 0))
                last = None
                prev = None
                for i, (q, v) in enumerate(pts):
                    eff = v if v is not None else last
                    g = growth(eff, prev) if i > 0 else None
                    if v is not None and g is not None:
                        y = int(q)
                        expected.append((f["area"], f["figure"], header[k + 1], era, f"{y} Q{int(round((q - y) * 4)) + 1}", g))
                    if v is not None:
                        last = v
                    prev = eff
    actual = [tuple(r) for r in bulletin_plans.method_comparison(df).collect()]
    assert_same_rows(actual, expected)


def test_anchored_trend_matches_python(landed):
    df, files = landed
    expected = []
    for f in latest_files(files, {"oph"}):
        recs = [r for r in python_records([f])]
        anchor = [r for r in recs if r[6] == 2007.0]
        assert anchor
        for j, name in ((7, "Gross Value Added"), (8, "Hours Worked"), (9, "Output Per Hour")):
            a = anchor[0][j]
            for r in recs:
                if 2007.0 <= r[6] <= 2025.5:
                    v = None if (a is None or a == 0 or r[j] is None) else 100.0 * r[j] / a
                    y = int(r[6])
                    expected.append((f["area"], f"{y} Q{int(round((r[6] - y) * 4)) + 1}", name, v))
    actual = [tuple(r) for r in bulletin_plans.anchored_trend(df).collect()]
    assert_same_rows(actual, expected)


def test_awkward_records(spark):
    # Made-up bulletin text for the test: a note spanning lines, doubled quotes,
    # LF-only line ends, labels with spaces, '[x]' and no final line end.
    content = (
        '"Figure 9: A title, with a comma",""\r\n'
        '"Notes","1. First note.\n2. Second ""quoted"" note."\r\n'
        '"Date","A","B","C","D"\n'
        '"Q1 2001 ","100","[x]","","7"\r\n'
        '"2001 Q2","102.5","abc","1e2"\r\n'
        '"2001 Q5","1","1","1","1"\r\n'
        '"Source: nowhere",""'
    )
    files = spark.createDataFrame(
        [(1, "a.csv", "Nowhere", "oph", "2001 Q2", None, content)],
        "file_id BIGINT, path STRING, area STRING, figure STRING, release STRING, landed_at TIMESTAMP, content STRING",
    )
    rows = sorted(tuple(r) for r in read_bulletin_records(files).collect())
    assert rows == [
        (1, "Nowhere", "oph", "2001 Q2", 4, "Q1 2001 ", 2001.0, 100.0, None, None, 7.0),
        (1, "Nowhere", "oph", "2001 Q2", 5, "2001 Q2", 2001.25, 102.5, None, 100.0, None),
    ]


def test_bulletin_revisions_match_python(landed):
    df, files = landed
    chosen = {}
    for f in files:
        if f["figure"] in ("oph", "opw"):
            k = (f["area"], f["figure"], f["release"])
            if k not in chosen or (f["landed_at"], f["file_id"]) > (chosen[k]["landed_at"], chosen[k]["file_id"]):
                chosen[k] = f
    series = defaultdict(list)
    for r in python_records(list(chosen.values())):
        y, q = r[3].split(" Q")
        series[(r[1], r[2], r[6])].append((int(y) * 4 + int(q), r[3], r[9]))
    expected = []
    for (area, figure, quarter), points in series.items():
        for i, (_, release, v) in enumerate(sorted(points)):
            prev_v = sorted(points)[i - 1][2] if i > 0 else None
            rev = None if (v is None or prev_v is None) else v - prev_v
            y = int(quarter)
            expected.append((area, figure, release, f"{y} Q{int(round((quarter - y) * 4)) + 1}", v, prev_v, rev))
    actual = [tuple(r) for r in bulletin_plans.bulletin_revisions(df).collect()]
    assert_same_rows(actual, expected)


def test_bulletin_measures_stand_side_by_side_for_every_quarter(spark):
    for scale in ("sf0.01", "odd"):
        table = read_table(spark, data_dir(scale), "bulletin_files")
        files = [f.asDict() for f in table.collect()]
        latest = {}
        for f in files:
            year, quarter = f["release"].split(" Q")
            key = (int(year) * 4 + int(quarter), f["landed_at"], f["file_id"])
            latest[f["area"], f["figure"]] = max(latest.get((f["area"], f["figure"]), (key, f)), (key, f), key=lambda x: x[0])
        values = defaultdict(list)
        quarters = defaultdict(set)
        for _, area, figure, _, _, _, quarter, *fields in python_records([f for _, f in latest.values()]):
            if figure in {figure for figure, _ in bulletin_plans.MEASURES.values()}:
                quarters[area].add(int(quarter * 4))
                for n, v in enumerate(fields, 1):
                    values[area, int(quarter * 4), figure, f"v{n}"] += [] if v is None else [v]
        mean = lambda x: sum(x) / len(x) if x else None
        expected = [
            (area, p / 4, f"{p // 4} Q{p % 4 + 1}", *[mean(values[area, p, *place]) for place in bulletin_plans.MEASURES.values()])
            for area, own in quarters.items() for p in range(min(own), max(own) + 1)
        ]
        assert_same_rows([tuple(r) for r in bulletin_plans.bulletin_measures(table).collect()], expected)


def test_a_bulletin_without_any_record_fails_the_anchored_trend(spark):
    files = spark.createDataFrame([(1, "p", "UK", "oph", "2025 Q3", None, "")], "file_id BIGINT, path STRING, area STRING, figure STRING, release STRING, landed_at TIMESTAMP, content STRING")
    with pytest.raises(Exception, match="without an anchor record: UK"):
        bulletin_plans.anchored_trend(files).collect()
