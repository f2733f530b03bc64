"""The command-line runner lists jobs and runs one by name."""

import pytest

from conftest import data_dir
from erpflow.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available_jobs())
    assert {"monthly_movement", "kpi_scorecard", "full_refresh"} <= set(listed)


def test_runs_a_job_and_writes_parquet(spark, tmp_path):
    out = tmp_path / "trend"
    assert main(["report_monthly_trend", data_dir("sf0.001"), "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
