"""Writers: exactly-once batch snapshots, invisible partial snapshots, new-only tables, and the command line."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid

import pytest
from pyspark.errors import AnalysisException

from blotter.sources.writers import (
    latest_snapshot_path,
    publish_snapshot,
    read_latest_snapshot,
    write_batch_snapshot,
    write_parquet_new,
)


def test_replayed_batch_is_written_once(spark, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    write_batch_snapshot(spark.range(5), root, 7)
    write_batch_snapshot(spark.range(100), root, 7)
    assert len(os.listdir(root)) == 1
    assert read_latest_snapshot(spark, root).count() == 5


def test_uncommitted_snapshot_is_ignored(spark, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    first = publish_snapshot(spark.range(3), root)
    # A newer folder without the committer's success marker, as a failed write leaves behind.
    partial = os.path.join(root, "snapshot=999999999999999-partial")
    spark.range(10).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert latest_snapshot_path(spark, root).endswith(os.path.basename(first))
    assert read_latest_snapshot(spark, root).count() == 3


def test_new_only_table_refuses_existing_target(spark, scratch):
    target = os.path.join(scratch, uuid.uuid4().hex)
    write_parquet_new(spark.range(2), target)
    with pytest.raises(AnalysisException):
        write_parquet_new(spark.range(9), target)
    assert spark.read.parquet(target).count() == 2


def test_command_line_runs_a_query(sf001):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    listed = subprocess.run([sys.executable, "-m", "blotter", "list"], capture_output=True, text=True, env=env, timeout=120)
    assert "busiest_months" in listed.stdout
    run = subprocess.run(
        [
            sys.executable, "-m", "blotter", "run", "street_incidents_by_day_part",
            "--data", sf001, "--show", "5", "--conf", "spark.ui.enabled=false",
        ],
        capture_output=True,
        text=True,
        env=env,
        timeout=300,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    assert "afternoon (12:00-16:59)" in run.stdout
