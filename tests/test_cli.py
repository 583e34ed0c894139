"""The command-line runner lists the jobs and writes one job's result."""

from quarry import __main__ as cli
from tests.conftest import data_dir


def test_list_and_run(spark, tmp_path, capsys):
    cli.main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "query_quarterly" in listed and "stream_sdmx_latest" in listed and len(listed) >= 40
    out = str(tmp_path / "annual")
    cli.main(["query_annual", data_dir("sf0.01"), out])
    assert spark.read.parquet(out).count() > 0
