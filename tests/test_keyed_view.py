"""The keyed view changes only where newer values come in."""

from __future__ import annotations

import datetime as dt

from geoenrich.sources import keyed_view


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


def test_upserts_touch_only_their_parts(spark, tmp_path):
    path = str(tmp_path / "view")

    def upsert(*rows):
        return keyed_view.upsert(spark.createDataFrame(list(rows), keyed_view.SCHEMA), path)

    first = [(f"k{i}", float(i), day(2), i) for i in range(500)]
    assert upsert(*first, ("k1", 9.0, day(1), 999)) == keyed_view.PARTS
    files = set((tmp_path / "view").rglob("*.parquet"))
    assert upsert(*first) == 0 and set((tmp_path / "view").rglob("*.parquet")) == files
    assert upsert(("k3", -3.0, day(3), 1), ("k3", -4.0, day(3), 0), ("k4", 0.0, day(1), 7)) == 1
    assert len({p.parent.name for p in set((tmp_path / "view").rglob("*.parquet")) - files}) == 1
    assert upsert(("new", 1.0, day(1), 1)) == 1
    got = {r.key: r.value for r in keyed_view.read(spark, path).collect()}
    assert got == {k: v for k, v, *_ in first} | {"k3": -3.0, "new": 1.0}


def test_empty_updates_and_unfinished_versions(spark, tmp_path):
    path = str(tmp_path / "view")
    assert keyed_view.upsert(spark.createDataFrame([], keyed_view.SCHEMA), path) == 0
    assert keyed_view.read(spark, path).count() == 0
    (tmp_path / "view" / "version=0" / "part=1").mkdir(parents=True)  # a write that was cut off
    assert keyed_view.upsert(spark.createDataFrame([("a", 1.0, day(1), 1)], keyed_view.SCHEMA), path) == 1
    assert [tuple(r)[:2] for r in keyed_view.read(spark, path).collect()] == [("a", 1.0)]
