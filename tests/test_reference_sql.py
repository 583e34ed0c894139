"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from quarry import jobs
from quarry.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, data_dir

TABLES = ["quarterly_panel", "annual_panel", "sdmx_coded_obs", "sdmx_labelled_obs", "bulletin_files", "sheet_cells", "workbook_landings", "code_lists"]


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    df = getattr(jobs, name)(spark, tables_dir)
    expected, columns = duck_rows(reference_sql()[name], tables_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert_same_rows([tuple(r) for r in df.collect()], expected)
