"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from paymetrics.__main__ import available_jobs, main


def test_lists_every_report_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "merchant_health_daily" in listed and "baseline_full_build" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_and_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/monetization"
    main(["monetization_daily", str(data_dir / "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
