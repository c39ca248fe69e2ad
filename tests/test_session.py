"""Session helpers: UTC, and scratch paths under the shared checkpoint folder."""

from __future__ import annotations

from streamfold.session import checkpoint_root, scratch_path, use_utc


def test_scratch_paths_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a.startswith(root.rstrip("/") + "/streamfold/job-") and a != b


def test_use_utc(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
