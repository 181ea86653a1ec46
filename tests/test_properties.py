"""Properties: the trailing-mean rewrite equals a brute-force band join, for any input."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geoenrich.functions import columns as C
from geoenrich.operators import enrich
from geoenrich.plans import features

BASE = dt.date(2024, 1, 1)
cells = st.sampled_from([(13.7, 100.6), (13.82, 100.53), (0.0, 0.0)])
obs = st.lists(st.tuples(cells, st.integers(0, 30), st.sampled_from([0.0, 0.25, 1.5, 3.33, -2.0, 10.01])),
               max_size=40)
keys = st.lists(st.tuples(cells, st.integers(0, 40)), min_size=1, max_size=15)


def brute_force(observations, wanted, days):
    out = {}
    for cell, d in set(wanted):
        vals = [v for c, od, v in observations if c == cell and d - days <= od <= d]
        mean = None
        if vals:
            exact = sum(Decimal(repr(v)) for v in vals) / len(vals)
            mean = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        out[(cell, d)] = (len(vals), mean)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(observations=obs, wanted=keys, days=st.integers(0, 9))
def test_trailing_stats_equal_band_join(spark, observations, wanted, days):
    o = spark.createDataFrame(
        [(c[0], c[1], BASE + dt.timedelta(days=d), v) for c, d, v in observations],
        "rounded_lat double, rounded_lon double, date date, precipitation_mm double")
    k = spark.createDataFrame([(c[0], c[1], BASE + dt.timedelta(days=d)) for c, d in set(wanted)],
                              "rounded_lat double, rounded_lon double, date date")
    joined = enrich.join_lookback(k, enrich.trailing_stats(o, days=days))
    rows = joined.select("rounded_lat", "rounded_lon", "date", "obs_rows",
                         C.rounded_mean(joined["obs_total"], joined["obs_rows"]).alias("m")).collect()
    got = {((r[0], r[1]), (r[2] - BASE).days): (r[3], r[4]) for r in rows}
    assert got == brute_force(observations, wanted, days)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(observations=obs)
def test_trailing_stats_do_not_depend_on_partitioning(spark, observations):
    rows = [(c[0], c[1], BASE + dt.timedelta(days=d), v) for c, d, v in observations]
    schema = "rounded_lat double, rounded_lon double, date date, precipitation_mm double"
    a = enrich.trailing_stats(spark.createDataFrame(rows, schema).repartition(1)).collect()
    b = enrich.trailing_stats(spark.createDataFrame(rows, schema).repartition(7)).collect()
    assert sorted(a) == sorted(b)


coords = st.floats(min_value=-180, max_value=180, allow_nan=False, allow_infinity=False)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(st.integers(0, 400), min_size=1, max_size=40),
       holidays=st.lists(st.integers(0, 400), max_size=10))
def test_holiday_flag_keeps_rows_and_matches_week(spark, days, holidays):
    rows = spark.createDataFrame([(i, BASE + dt.timedelta(days=d)) for i, d in enumerate(days)], "id int, date date")
    cal = spark.createDataFrame([((BASE + dt.timedelta(days=h)).isoformat(), "h") for h in holidays] +
                                [((BASE + dt.timedelta(days=h)).isoformat(), "again") for h in holidays],
                                "holiday_date string, holiday_name string")
    flagged = {r.id: r.holiday_this_week for r in enrich.flag_calendar_week(rows, cal).collect()}
    assert len(flagged) == len(days)

    def week(d):  # Monday of the Sunday-to-Saturday week holding d
        day = BASE + dt.timedelta(days=d)
        return day + dt.timedelta(days=1) - dt.timedelta(days=(day + dt.timedelta(days=1)).weekday())

    hweeks = {week(h) for h in holidays}
    assert flagged == {i: week(d) in hweeks for i, d in enumerate(days)}


def test_features_do_not_depend_on_shuffle_partitions(spark, data_root):
    small = f"{data_root}/sf0.001"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = features.features_frame(spark, small).collect()
            results.append(sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] and results[0]
