"""Hand-built cases for cleaning and enrichment, with expected values derived by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.operators import cleaning, enrich

D = dt.date

# Made-up reports for the test: case number, labels, "lon,lat" text, areas, timestamp text.
REPORTS = [
    (1, "{ถนน,ทางเท้า}", "100.53084,13.81865", "S", "D", "P", "2024-04-10 08:00:00+00"),
    (2, "{ถนน,ทางเท้า}", "100.53084,13.81865", "S", "D", "P", "2024-04-10 17:30:00+00"),
    (3, "{น้ำท่วม}", "100.53084,13.81865", "S", "D", "P", "2024-04-21 09:00:00+00"),
    (4, "{PM2.5}", "100.6001,13.7002", "S", "D", "P", "2024-04-10 09:00:00+00"),
    (5, "{ถนน}", "100.53084,13.81865", "S", "D", "P", "2023-01-01 09:00:00+00"),
    (6, "{ถนน}", "100.53084,13.81865", "S", "D", "P", "2024-04-11 09:00:00+00"),
    (7, "{ถนน}", "100.53084", "S", "D", "P", "2024-04-10 09:00:00+00"),
    (8, "{}", "100.53084,13.81865", "S", "D", "P", "2024-04-10 09:00:00+00"),
    (9, "{ถนน,other}", "100.53084,13.81865", "S", "D", "P", "2024-04-10 09:00:00+00"),
    (10, "{ถนน, ทางเท้า}", "100.53084,13.81865", "S", "D", "P", "2024-04-10 09:00:00+00"),
    (11, "{ถนน}", "100.53084,13.81865", "S", "D", "P", "2022-09-01 23:59:59+00"),
    (12, "{ถนน}", "100.53084,13.81865", "S", "D", "P", "not a date"),
    (13, "{ถนน}", "100.53084,13.81865", "S", None, "P", "2024-04-10 09:00:00+00"),
    (14, "{ถนน}", "100.53084,13.81865", "S", "D", "https://example.org/a.jpg", "2024-04-10 09:00:00+00"),
    (15, "{ถนน}", None, "S", "D", "P", "2024-04-10 09:00:00+00"),
    (16, "{ถนน}", None, None, None, None, None),
]

HOLIDAYS = [("2023-01-01", "h1"), ("2023-01-02", "h2"), ("2024-04-08", "h3"), ("2024-04-12", "h4"),
            ("2024-04-13", "h5"), ("2024-04-14", "h6"), ("2024-04-15", "h7"), ("2024-04-16", "h8")]

# Rain log in the file layout: lat holds the longitude and long the latitude.
RAIN = [(D(2024, 4, 2), 100.53, 13.82, 13.82, 100.53, 100.0),
        (D(2024, 4, 3), 100.53, 13.82, 13.82, 100.53, 8.0),
        (D(2024, 4, 7), 100.53, 13.82, 13.82, 100.53, 1.0),
        (D(2024, 4, 10), 100.53, 13.82, 13.82, 100.53, 1.0),
        (D(2024, 4, 11), 100.53, 13.82, 13.82, 100.53, 50.0),
        (D(2024, 4, 14), 100.53, 13.82, 13.82, 100.53, 3.0),
        (D(2024, 4, 20), 100.53, 13.82, 13.82, 100.53, 0.0)]

PM25 = [(D(2023, 1, 1), 41.5, 13.82, 100.53), (D(2024, 4, 10), 35.126, 13.82, 100.53),
        (D(2024, 4, 21), 20.0, 13.82, 100.53), (D(2024, 4, 10), None, 13.7, 100.6)]

EXPECTED = {
    (2023, 52, D(2023, 1, 1), 13.81865, 100.53084, "S", "D", "P", ("ถนน",), True, 0.0, 41.5),
    (2024, 15, D(2024, 4, 10), 13.81865, 100.53084, "S", "D", "P", ("ถนน", "ทางเท้า"), True, 3.33, 35.13),
    (2024, 15, D(2024, 4, 10), 13.7002, 100.6001, "S", "D", "P", ("PM2.5",), True, 0.0, 0.0),
    (2024, 16, D(2024, 4, 21), 13.81865, 100.53084, "S", "D", "P", ("น้ำท่วม",), False, 1.5, 20.0),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for case, typ, coords, sub, dis, prov, ts in REPORTS:
        rows.append((str(case), typ, None, None, None, None, coords, None, sub, dis, prov, ts,
                     "open", None, 0, None))
    return spark.createDataFrame(rows, schemas.ISSUE_REPORTS)


@pytest.fixture(scope="module")
def side(spark):
    return (spark.createDataFrame(HOLIDAYS, schemas.HOLIDAY_CALENDAR),
            spark.createDataFrame(RAIN, schemas.RAIN_DAILY),
            spark.createDataFrame(PM25, schemas.PM25_DAILY))


def _rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_clean_keeps_cases_1_to_7(raw):
    kept = cleaning.keep_clean(raw).select("ticket_id").collect()
    assert sorted(int(r[0]) for r in kept) == [1, 2, 3, 4, 5, 6, 7]


def test_clean_columns(raw):
    clean = cleaning.clean_reports(raw).collect()
    by_date = {(r.date, tuple(r.type_array)): r for r in clean}
    r5 = by_date[(D(2023, 1, 1), ("ถนน",))]
    assert (r5.year, r5.week) == (2023, 52)
    r7 = [r for r in clean if r.lat is None]
    assert len(r7) == 1 and r7[0].long == 100.53084


def test_quarantine_reasons(raw):
    got = {int(r.ticket_id): r.reason for r in cleaning.quarantine(raw).collect()}
    assert got == {8: "unlabelled", 9: "labels", 10: "labels", 11: "date", 12: "date",
                   13: "areas", 14: "links", 15: "links", 16: "sparse"}


def test_stage_counts(raw):
    got = dict(cleaning.stage_counts(raw).collect())
    assert got == {"raw": 16, "sparse": 15, "unlabelled": 14, "date": 12, "areas": 11,
                   "links": 9, "labels": 7}


def test_features(raw, side):
    holidays, rain, pm25 = side
    out = enrich.enrich(cleaning.clean_reports(raw), holidays, rain, pm25)
    assert out.columns == list(schemas.FEATURE_COLUMNS)
    assert _rows(out) == EXPECTED
    assert out.count() == 4


def test_features_left_keeps_reports_without_pm25(raw, side):
    holidays, rain, pm25 = side
    out = enrich.enrich(cleaning.clean_reports(raw), holidays, rain, pm25, how="left")
    assert out.count() == 6


def test_features_monday_weeks(raw, side):
    holidays, rain, pm25 = side
    out = enrich.enrich(cleaning.clean_reports(raw), holidays, rain, pm25, first_day="monday")
    sunday = out.filter(F.col("date") == D(2024, 4, 21)).collect()
    assert [r.holiday_this_week for r in sunday] == [True]


def test_lookback_span_is_eight_days(raw, side):
    holidays, rain, pm25 = side
    out = enrich.enrich(cleaning.clean_reports(raw), holidays, rain, pm25, days=8)
    r = out.filter((F.col("date") == D(2024, 4, 10)) & (F.col("lat") == 13.81865)).collect()
    assert [x.avg_precipitation_7days for x in r] == [27.5]
