"""The command-line runner prints a job's rows or writes them as Parquet."""

from __future__ import annotations

from roadtoll import cli


def test_cli_prints_and_writes(spark, sf0001, tmp_path, capsys):
    cli.main(["severity_index", sf0001, "--show", "2"])
    assert "severity_index" in capsys.readouterr().out
    out = str(tmp_path / "holidays")
    cli.main(["holiday_dates", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == cli.JOBS["holiday_dates"](spark, sf0001).count()


def test_every_job_is_documented():
    assert all((fn.__doc__ or "").strip() for fn in cli.JOBS.values())
