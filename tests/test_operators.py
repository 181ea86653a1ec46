"""Single-purpose operators on small made-up rows, including nulls and awkward values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoenrich.functions import columns as C
from geoenrich.operators import cleaning, enrich, labels, series

D = dt.date


def test_filters(spark):
    df = spark.createDataFrame(
        [("{a}", D(2022, 9, 2), "s", "d", "p"), ("{}", D(2023, 1, 1), "s", "d", "p"),
         (None, D(2023, 1, 1), "s", None, "p"), ("{a}", D(2022, 9, 1), "https:x", "d", "p"),
         ("{a}", None, "s", "d", "p")],
        "type string, date date, subdistrict string, district string, province string")
    assert cleaning.drop_unlabelled(df).count() == 3
    assert cleaning.after_date(df).count() == 3
    assert cleaning.require_columns(df).count() == 4
    assert cleaning.reject_prefix(df, ["type", "subdistrict"]).count() == 3
    assert cleaning.project(df, ["type", "date"], {"type": "t"}).columns == ["t", "date"]


def test_labels_within_and_sparse(spark):
    df = spark.createDataFrame([(["ถนน", "ถนน"],), (["ถนน", "x"],), ([" ถนน"],)], "type_array array<string>")
    assert cleaning.labels_within(df).count() == 1
    sparse = spark.createDataFrame([(1, None, None, 2.0), (1, 2, 3, float("nan"))], "a int, b int, c int, d double")
    assert cleaning.drop_sparse_rows(sparse, 3, ignored=()).count() == 1


def test_temporal_and_coords(spark):
    df = spark.createDataFrame([("2024-04-10",), ("20240410",), ("2024-04-10T23:00",),
                                ("2024-04-10 05:00:00",), ("junk",), (None,)], "s string")
    got = [r[0] for r in df.select(C.parse_temporal("s")).collect()]
    assert got == [D(2024, 4, 10)] * 4 + [None, None]
    coords = spark.createDataFrame([("100.5,13.7",), ("100.5, 13.7",), ("100.5",), ("a,b",), ("NaN,1",)], "c string")
    lat, lon = C.parse_coords("c")
    assert [tuple(r) for r in coords.select(lat, lon).collect()] == [
        (13.7, 100.5), (13.7, 100.5), (None, 100.5), (None, None), (1.0, None)]


def test_presence_fill_round_swap(spark):
    df = spark.createDataFrame([(None, 1.005, 2.0, 3.0), (1.0, float("nan"), 2.0, 3.0)],
                               "m double, v double, lat double, long double")
    assert [r[0] for r in df.select(C.presence_flag("m")).collect()] == [False, True]
    filled = enrich.fill_missing(df, {"m": 0.0, "v": 0.0})
    assert [tuple(r)[:2] for r in filled.collect()] == [(0.0, 1.005), (1.0, 0.0)]
    assert enrich.round_measures(df, ["v"]).first().v == 1.01
    assert enrich.swap_axes(df).first()[2:] == (3.0, 2.0)


def test_trailing_mean_and_same_day(spark):
    obs = spark.createDataFrame([(13.7, 100.6, D(2024, 4, 1), 1.0), (13.7, 100.6, D(2024, 4, 8), 2.0),
                                 (13.7, 100.6, D(2024, 4, 9), 4.0)],
                                "rounded_lat double, rounded_lon double, date date, precipitation_mm double")
    rows = spark.createDataFrame([(13.7, 100.6, D(2024, 4, 8)), (13.7, 100.6, D(2024, 4, 20)),
                                  (None, None, D(2024, 4, 8))],
                                 "rounded_lat double, rounded_lon double, date date")
    got = {r.date if r.rounded_lat else None: r.avg_precipitation_7days
           for r in enrich.trailing_mean(rows, obs).collect()}
    assert got == {D(2024, 4, 8): 1.5, D(2024, 4, 20): None, None: None}
    pm = spark.createDataFrame([(13.7, 100.6, D(2024, 4, 8), 5.0), (13.7, 100.6, D(2024, 4, 8), 6.0)],
                               "rounded_lat double, rounded_lon double, date date, pm2_5 double")
    assert enrich.join_same_day(rows, pm).count() == 2
    assert enrich.join_same_day(rows, pm, how="left").count() == 4


def test_sentinel_split_union(spark):
    df = spark.createDataFrame([(1.5, None), (-999.0, "x"), (0.0, None), (-1.0, None)], "precipitation_mm double, reason string")
    assert series.drop_sentinel(df).count() == 3
    good, bad = series.split_failed(df)
    assert (good.count(), bad.count()) == (3, 1)
    assert series.union_series(df, df, df).count() == 12
    assert df.filter(F.col("precipitation_mm") < 0).count() == 2


def test_multi_hot_fitted(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["a"],), (["c"],), ([],)], "type_array array<string>")
    rows, vocab = labels.multi_hot_fitted(df)
    assert vocab[0] == "a" and set(vocab) == {"a", "b", "c"}
    for r in rows.collect():
        hot = {vocab[i] for i in r.label_vector.indices}
        assert hot == set(r.type_array)
        assert set(r.label_vector.values) <= {1.0}
