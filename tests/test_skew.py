"""Skewed input: one report copied a third of all rows times, one cell holding most reports.

Copies must collapse to one feature row, and Spark must split a hot cell-day without changing any row.
"""

from __future__ import annotations

import datetime as dt

import pytest

from geoenrich import schemas
from geoenrich.operators import cleaning, enrich

D = dt.date
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",  # a split needs several map tasks
}


def _raw(spark):
    # Made-up reports for the test.
    hot = ("{ถนน}", "100.53084,13.81865", "S", "D", "P", "2024-04-10 08:00:00+00")
    rows = [hot] * 1500
    rows += [("{ถนน}", f"100.53{i % 10},13.81{i % 7}", "S", "D", "P",
              f"2024-04-{1 + i % 28:02d} 08:00:00+00") for i in range(1500)]
    rows += [("{น้ำท่วม}", f"100.{60 + i % 30},13.{70 + i % 20}", "S", f"D{i % 5}", "P",
              f"2024-04-{1 + i % 28:02d} 09:00:00+00") for i in range(1500)]
    full = [(str(i), t, None, None, None, None, c, None, s, d, p, ts, "open", None, 0, None)
            for i, (t, c, s, d, p, ts) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.ISSUE_REPORTS)


def _side(spark):
    hol = spark.createDataFrame([("2024-04-08", "h"), ("2024-04-20", "h2")], schemas.HOLIDAY_CALENDAR)
    rain = spark.createDataFrame(
        [(D(2024, 4, d), 100.53, 13.82, 13.82, 100.53, float(d)) for d in range(1, 29)]
        + [(D(2024, 4, d), 100.53, 13.82, 13.82, 100.53, 1.0) for d in range(1, 29)],
        schemas.RAIN_DAILY)
    pm = spark.createDataFrame(
        [(D(2024, 4, d), 10.0 + d, lat / 100, lon / 100) for d in range(1, 29)
         for lat in range(1381, 1383) for lon in range(10053, 10054)]
        + [(D(2024, 4, d), None, 13.7 + k / 100, 100.6 + k / 100) for d in range(1, 29) for k in range(20)],
        schemas.PM25_DAILY)
    return hol, rain, pm


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture
def splitting(spark):
    """Thresholds low enough for the skew of a small table; broadcasts off."""
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_copies_collapse_to_one_row(spark, splitting):
    rows = _rows(enrich.enrich(cleaning.clean_reports(_raw(spark)), *_side(spark)))
    assert len([r for r in rows if r[2] == D(2024, 4, 10) and r[3] == 13.81865 and r[4] == 100.53084]) == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_cell_day_is_split(spark, splitting, how):
    # Made-up reports: four fifths are different reports of one cell on one day.
    spots = [(13.82 + (i % 97) / 1e5, 100.53 + i / 1e7) if i % 5 else (13.7 + i % 20 / 100, 100.6) for i in range(20_000)]
    clean = spark.createDataFrame(
        [(2024, 15, D(2024, 4, 10 if i % 5 else 1 + i % 28), lat, lon, f"S{i}", "D", "P", ["ถนน"])
         for i, (lat, lon) in enumerate(spots)], schemas.CLEAN_REPORTS).repartition(8)
    enriched = enrich.enrich(clean, *_side(spark), how=how)
    split = _rows(enriched)
    assert "skew=true" in enriched._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    assert split == _rows(enrich.enrich(clean, *_side(spark), how=how)) and len(split) > 15_000
