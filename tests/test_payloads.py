"""Hand-built API responses, topic messages and pages with their expected readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions import columns as C
from geoenrich.operators import  series

TS = dt.datetime(2025, 1, 20, 9, 0, 0)

HOURLY = ('{"hourly":{"time":["2024-04-10T00:00","2024-04-10T01:00","2024-04-10T23:00",'
          '"2024-04-11T00:00"],"pm2_5":[10,null,20,null]}}')
DAILY = '{"properties":{"parameter":{"PRECTOTCORR":{"20240410":1.5,"20240411":-999.0,"20240412":0.0,"20240413":null}}}}'


def _responses(spark, bodies):
    rows = [(i, i, 13.7, 100.6, TS, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_hourly_daily_means(spark):
    checked = series.check_aq_responses(_responses(spark, [(200, HOURLY)]))
    hourly = series.explode_hourly(checked.filter(F.col("reason").isNull()), ["response_id"])
    got = {r.date: r.pm2_5 for r in series.daily_means(hourly, ["response_id"]).collect()}
    assert got == {dt.date(2024, 4, 10): 15.0, dt.date(2024, 4, 11): None}


def test_hourly_rejects(spark):
    bodies = [(200, "{}"), (200, '{"hourly":{"time":[],"pm2_5":[]}}'),
              (200, '{"hourly":{"time":["2024-04-10T00:00"],"pm2_5":[1,2]}}'),
              (200, HOURLY[:40]), (500, HOURLY), (200, None), (200, "[1, 2]")]
    got = [r.reason for r in series.check_aq_responses(_responses(spark, bodies)).orderBy("response_id").collect()]
    assert got == ["no_series", "no_series", "unequal_lengths", "invalid_json", "status",
                   "invalid_json", "invalid_json"]


def test_only_one_whole_json_object_counts(spark):
    """Texts made up for the test that a parser which stops early would accept."""
    good = ['{"a":1}', ' \n{"a":[1]}\t ', '{"a":"}],[{"}']
    bad = ['{"a":1}],[{}', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1}{"b":2}', "{'a':1}", '{"a":1},7],[{}', "[1]", "1", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", C.json_object(F.col("t")).isNotNull().alias("ok"))
    assert {r.t for r in rows.collect() if r.ok} == set(good)


def test_readings_that_are_no_numbers_become_null(spark):
    for values, wanted in [('[1,"2",null,2.5]', [1.0, None, None, 2.5]), ('["1","2","3","4"]', [None] * 4),
                           ("[true,false,true,true]", [None] * 4), ("[1e2,-0.5,3,null]", [100.0, -0.5, 3.0, None])]:
        body = HOURLY.replace("[10,null,20,null]", values)
        row = series.check_aq_responses(_responses(spark, [(200, body)])).first()
        assert (row["reason"], row["values"]) == (None, wanted)


def test_daily_map_readings(spark):
    checked = series.check_rain_responses(_responses(spark, [(200, DAILY)]))
    entries = series.explode_daily_map(checked, ["response_id"])
    got = {r.date: r.precipitation_mm for r in series.kept_readings(entries, ["response_id"]).collect()}
    assert got == {dt.date(2024, 4, 10): 1.5, dt.date(2024, 4, 12): 0.0}
    reasons = sorted(r.reason for r in entries.select(series.reading_reason().alias("reason")).collect()
                     if r.reason)
    assert reasons == ["null_reading", "sentinel"]


def test_rain_rejects(spark):
    bodies = [(503, None), (200, '{"messages": ["Invalid request"], "header": {}}'),
              (200, '{"properties":{"parameter":{"PRECTOTCORR":{}}}}'), (200, DAILY[:50])]
    got = [r.reason for r in series.check_rain_responses(_responses(spark, bodies)).orderBy("response_id").collect()]
    assert got == ["status", "no_series", "no_series", "invalid_json"]


def test_series_keys(spark):
    row = spark.range(1).select(
        C.pm25_key(F.lit(13.7), F.lit(100.6), F.lit(dt.date(2024, 4, 10))).alias("a"),
        C.rain_key(F.lit(13.7), F.lit(100.6), F.lit(dt.date(2024, 4, 10))).alias("b"),
        C.snap_to_grid(F.lit(13.745)).alias("c")).first()
    assert (row.a, row.b, row.c) == ("pm25:13.7:100.6:2024-04-10", "rain:13.7:100.6:20240410", 13.75)


def test_upsert_latest_is_idempotent(spark):
    log = spark.createDataFrame(
        [("k", 1.0, TS, 1), ("k", 2.0, TS, 2), ("j", 3.0, TS, 1)], "key string, value double, fetched_at timestamp, response_id long")
    once = sorted(series.upsert_latest(log).collect())
    twice = sorted(series.upsert_latest(log.unionByName(log)).collect())
    assert once == twice == [("j", 3.0), ("k", 2.0)]


PAGE = ("<html><body><table><tr><th>Day</th><th>Date</th><th>Name</th><th>Type</th></tr>"
        "<tr><td>Sat</td><td>apr 13</td><td><a>King&#39;s Day</a></td><td>x</td></tr>"
        "<tr><td>Sun</td><td>\n  Foo 13 </td><td>Odd</td><td>x</td><td>comment</td></tr>"
        "<tr><td>Mon</td><td>Apr 15</td><td>Short</td></tr>"
        "<tr><td>Tue</td><td>TBC</td><td>No space</td><td>x</td></tr>"
        "</table><table><tr><td>a</td><td>Jan 01</td><td>Second table</td><td>x</td></tr></table></body></html>")


def test_holiday_dates_from_cells(spark):
    df = spark.createDataFrame([(2024, "apr 13"), (2024, "Foo 13"), (2024, "TBC"), (2023, "Feb 29"),
                                (2024, "DEC 1"), (2024, "Nov 02")], "year int, d string")
    got = [r[0] for r in df.select(C.month_day_date("year", "d")).collect()]
    assert got == [dt.date(2024, 4, 13), None, None, None, dt.date(2024, 12, 1), dt.date(2024, 11, 2)]
