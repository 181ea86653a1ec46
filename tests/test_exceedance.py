"""Days above the PM2.5 limit, and rain series in either layout, on hand-built rows."""

from __future__ import annotations

from datetime import date

from geoenrich.operators.enrich import rain_observations
from geoenrich.plans import weather


def test_exceedance_days_count_dates_once(spark, tmp_path):
    rows = [(date(2024, 1, 1), 37.5), (date(2024, 1, 2), 37.6), (date(2024, 1, 2), 37.6), (date(2024, 1, 2), 3.0),
            (date(2024, 1, 3), None), (date(2024, 1, 4), float("nan")), (date(2024, 2, 9), 1.0)]
    spark.createDataFrame([(*r, 13.7, 100.5) for r in rows], "date date, pm2_5 double, rounded_lat double, rounded_lon double") \
        .write.parquet(str(tmp_path / "pm25_daily.parquet"))
    got = {(r.month, r.days, r.exceedance_days) for r in weather.cell_pm25_exceedance_days(spark, str(tmp_path)).collect()}
    assert got == {(date(2024, 1, 1), 2, 1), (date(2024, 2, 1), 1, 0)}


def test_rain_series_in_either_layout(spark):
    log = spark.createDataFrame([(100.5, 13.7, 0.0, 0.0, date(2024, 1, 1), 2.0)],
                                "lat double, long double, rounded_lat double, rounded_lon double, date date, precipitation_mm double")
    series = spark.createDataFrame([(13.7, 100.5, date(2024, 1, 1), 2.0)],
                                   "rounded_lat double, rounded_lon double, date date, precipitation_mm double")
    assert rain_observations(log).collect() == rain_observations(series).collect()
