"""Write-once batch folders: a replayed batch neither duplicates nor deletes rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from geoenrich.sources.storage import is_committed, write_once


def test_write_once_skips_a_finished_write(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert not is_committed(spark, path)
    assert write_once(df, path)
    assert is_committed(spark, path)
    assert not write_once(spark.createDataFrame([(3, "c")], "k int, v string"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]
