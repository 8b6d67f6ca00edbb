"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from tagscope.__main__ import job_names, main
from tagscope.plans import jobs
from tests.oracle import rows_of


def test_lists_every_job():
    names = job_names()
    assert "language_trends" in names and "full_analysis_run" in names and "Archive" not in names


def test_writes_a_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "hours")
    assert main(["hour_histogram", small_dir, "--out", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.hour_histogram(spark, small_dir))
