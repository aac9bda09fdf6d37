import json

import pytest

from railyard import __main__ as cli
from tests.conftest import tables_dir


def test_command_line_passes_parameters(spark, tmp_path):
    out, topics = str(tmp_path / "out"), str(tmp_path / "topics")
    assert cli.main(["daily_publish", "--tables", tables_dir("sf0.01"), "--out", out, "--set", "first=20260203",
                     "--set", "last=20260203", "--set", f"out_dir={topics}"]) == 0
    assert {(r.job, r.run_ymd) for r in spark.read.parquet(out).collect()} == {("schedule", "20260203"), ("delay", "20260202")}
    with pytest.raises(SystemExit):
        cli.main(["daily_publish", "--tables", "x", "--out", out, "--set", "colour=red"])
