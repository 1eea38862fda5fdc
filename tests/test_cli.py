"""The command-line runner lists the jobs and writes a job's result."""

import os

from tidemark.__main__ import jobs, main


def test_list_covers_the_plan_modules(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "prescription_daily_metrics:" in listed and "flatten_api_indexed:" in listed
    assert len(jobs()) >= 85


def test_run_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "wc")
    assert main(["run", "word_count", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", os.path.join(data_root, "sf0.001"), str(tmp_path / "x")]) == 2
