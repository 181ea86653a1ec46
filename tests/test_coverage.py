"""Missing weather ranges and nearest known cells on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import random

from geoenrich.plans import coverage


def day(n: int) -> dt.date:
    return dt.date(2024, 5, 1) + dt.timedelta(n - 1)


def test_missing_ranges(spark):
    def need(metric, cell, date, reports, back):
        return [(metric, cell, 100.0, date, reports, date - dt.timedelta(k)) for k in range(back + 1)]

    needs = need("pm25", 13.0, day(1), 2, 0) + need("pm25", 13.0, day(5), 1, 0) + need("pm25", 13.0, day(9), 4, 0)
    needs += need("rain", 13.0, day(10), 3, 7) + need("rain", 13.0, day(12), 5, 7) + need("pm25", 14.0, day(3), 1, 0)
    logged = [("pm25", 13.0, 100.0, day(7)), ("pm25", 13.0, 100.0, day(7)), ("pm25", 13.0, 100.0, day(20)),
              ("rain", 13.0, 100.0, day(4)), ("rain", 13.0, 100.0, day(11)), ("pm25", 15.0, 100.0, day(1))]
    got = coverage.missing_ranges(
        spark.createDataFrame(needs, "metric string, rounded_lat double, rounded_lon double, date date, reports long, day date"),
        spark.createDataFrame(logged, "metric string, rounded_lat double, rounded_lon double, day date"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("pm25", 13.0, 100.0, day(1), day(6), 3), ("pm25", 13.0, 100.0, day(8), day(9), 4), ("pm25", 14.0, 100.0, day(3), day(3), 1),
        ("rain", 13.0, 100.0, day(3), day(3), 3), ("rain", 13.0, 100.0, day(5), day(10), 8), ("rain", 13.0, 100.0, day(12), day(12), 5)]


def test_nearest_known_cell(spark):
    draw = random.Random(2)
    known = [(day(d), draw.randrange(1350, 1400), draw.randrange(10030, 10090), draw.random()) for d in (1, 2) for _ in range(150)]
    known = list({r[:3]: r for r in known}.values()) + [(day(3), -9000, -18000, 0.5), (day(3), 9000, 18000, 0.7)]
    wanted = [(day(d), draw.randrange(1340, 1410), draw.randrange(10020, 10100)) for d in (1, 2, 3, 4) for _ in range(40)]
    wanted += [(day(d), x, y) for d in (1, 3) for x, y in ((0, 0), (-9000, 18000), (9000, -1), (1375, 10060))]
    got = coverage.nearest_known(spark.createDataFrame(wanted, "date date, x long, y long").distinct(),
                                 spark.createDataFrame(known, "date date, x long, y long, value double")).collect()
    assert {(r.date, r.x, r.y) for r in got} == set(wanted) and len(got) == len(set(wanted))
    for r in got:
        near = min((((r.x - x) ** 2 + (r.y - y) ** 2, x, y, v) for d, x, y, v in known if d == r.date), default=(None,) * 4)
        assert tuple(r.nearest) == near
