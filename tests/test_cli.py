"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from geoenrich import __main__ as cli


def test_run_a_job(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "cells")
    assert cli.main(["report_cells", "--data-dir", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
