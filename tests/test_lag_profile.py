"""Reports after heavy rain against other days, on hand-built rows."""

from __future__ import annotations

from datetime import date

from geoenrich import config, schemas
from geoenrich.plans import weather


def test_lags_and_other_days(spark, tmp_path):
    # Made-up rows. One cell with heavy rain on 1 and 3 March 2024, logged twice; another with light rain.
    rain = [(100.5, 13.7, 0.0, 0.0, date(2024, 3, d), mm) for d, mm in ((1, 20.0), (1, 20.0), (2, 19.9), (3, 50.0))]
    rain.append((100.6, 13.7, 0.0, 0.0, date(2024, 3, 1), 5.0))
    spark.createDataFrame([(d, a, b, c, e, mm) for a, b, c, e, d, mm in rain], schemas.RAIN_DAILY) \
        .write.parquet(str(tmp_path / "rain_daily.parquet"))
    road = config.ALLOWED_LABELS[0]
    days = ["2024-03-03", "2024-03-03", "2024-03-10", "2024-03-11"]
    rows = [(str(i), "{%s}" % road, None, None, None, None, spot, None, "S", "D", "P", f"{day} 08:00:00+00", "open", None, 0, None)
            for i, (day, spot) in enumerate([(d, "100.5,13.7") for d in days] + [("2024-03-03", "100.6,13.7")])]
    spark.createDataFrame(rows, schemas.ISSUE_REPORTS).write.parquet(str(tmp_path / "issue_reports.parquet"))
    got = {(r.label, r.lag_days): r for r in weather.report_weather_lag_profile(spark, str(tmp_path)).collect()}
    assert len(got) == 8 * len(config.ALLOWED_LABELS)
    # 3 March is lag 0 of its own rain and lag 2 of the first; 10 March is lag 7 of the second.
    assert [got[road, k].mean_after for k in range(8)] == [1.0, 0, 1.0, 0, 0, 0, 0, 0.5]
    other = 868 - 10  # rain days and the week after them: 1 to 10 March
    assert {(r.after_days, r.other_days) for r in got.values()} == {(2, other)}
    assert got[road, 4].mean_other == 1 / other and got[config.ALLOWED_LABELS[1], 0].mean_other == 0
