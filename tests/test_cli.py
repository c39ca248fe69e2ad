"""The command line lists the jobs and runs one into a table."""

from __future__ import annotations

from streamfold.__main__ import jobs, main


def test_jobs_are_found():
    found = jobs()
    assert "orders_at_rate_in_force" in found
    assert "keyed_quantity_changes" in found
    assert all(callable(f) for f in found.values())


def test_run_writes_a_table(spark, tiny, tmp_path):
    out = str(tmp_path / "gaps")
    assert main(["run", "rate_update_gaps", tiny, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nonexistent", "/nonexistent"]) == 2
