"""Growth on compacted rows equals a row-by-row reading of the same rules."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.growth import growth_qoq

SCHEMA = "quarter DOUBLE, country STRING, industry STRING, variable STRING, value DOUBLE"

values = st.one_of(st.none(), st.just(0.0), st.sampled_from([50.0, 80.5, 100.0, 101.25, 120.0]))
points = st.lists(st.tuples(st.integers(min_value=0, max_value=7), values), min_size=1, max_size=14)


def growth(v, p):
    if v is None or p is None or p == 0:
        return None
    return float(np.rint((v / p - 1) * 100 * 100) / 100) + 0.0


def brute_force(rows, gaps, fill):
    rows = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0.0))
    own, last = [], None
    for _, v in rows:
        if v is not None:
            last = v
        own.append((v if v is not None else last) if fill == "ffill" else v)
    out = []
    for i, (q, v) in enumerate(rows):
        if gaps == "row":
            prev = own[i - 1] if i > 0 else None
        else:
            before = [j for j, (qq, _) in enumerate(rows) if qq == q - 1]
            prev = own[before[-1]] if before else None
        out.append((2020 + q / 4, v, growth(own[i], prev)))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points, points)
def test_growth_matches_row_by_row_reading(spark, a, b):
    data = [(2020 + q / 4, "A", "Total", "OPH", v) for q, v in a] + [(2020 + q / 4, "B", "Total", "OPH", v) for q, v in b]
    df = spark.createDataFrame(data, SCHEMA)
    for gaps in ("row", "calendar"):
        for fill in ("ffill", "none"):
            got = growth_qoq(df, gaps=gaps, fill=fill).collect()
            for country, pts in (("A", a), ("B", b)):
                actual = sorted(((r["quarter"], r["value"], r["growth"]) for r in got if r["country"] == country), key=repr)
                assert actual == brute_force(pts, gaps, fill), (country, gaps, fill)
