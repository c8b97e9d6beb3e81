"""Tests for scratch directories and concurrent job execution."""

from pathlib import Path

import pytest

from tripmarts.session import run_concurrently, create_scratch_dir


def test_scratch_dirs_are_unique_and_created_under_checkpoint_dir(spark, tmp_path):
    create_scratch_dir(spark, "test")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    scratch_dirs = {Path(create_scratch_dir(session, "test")) for _ in range(2)}
    assert len(scratch_dirs) == 2 and scratch_dirs == set(tmp_path.iterdir())


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_new_sessions_inherit_test_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/New_York"
    )
