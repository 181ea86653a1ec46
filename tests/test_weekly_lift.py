"""Holiday-week lift per cell on made-up reports: empty weeks count as zero."""

from __future__ import annotations

import os
import tempfile

from geoenrich import schemas
from geoenrich.plans import feature_stats


def _report(i, day):
    # Made-up report in one cell (13.82, 100.53) on the given April 2024 day.
    return (str(i), "{ถนน}", None, None, None, None, "100.53084,13.81865", None, "S", "D", "P",
            f"2024-04-{day:02d} 08:00:00+00", "open", None, 0, None)


def test_lift_counts_empty_weeks_as_zero(spark):
    data_dir = tempfile.mkdtemp(prefix="lift-")
    # Weeks (Sunday to Saturday, named by Monday): Apr 1 (3 reports), Apr 8 (none), Apr 15 (1),
    # Apr 22 (2). The holiday on Sunday Apr 14 belongs to the week of Monday Apr 15.
    days = [1, 2, 3, 16, 22, 23]
    spark.createDataFrame([_report(i, d) for i, d in enumerate(days)], schemas.ISSUE_REPORTS) \
        .write.parquet(os.path.join(data_dir, "issue_reports.parquet"))
    spark.createDataFrame([("2024-04-14", "h")], schemas.HOLIDAY_CALENDAR) \
        .write.parquet(os.path.join(data_dir, "holiday_calendar.parquet"))
    row = feature_stats.cell_holiday_lift(spark, data_dir).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.rounded_lat, r.rounded_lon) == (13.82, 100.53)
    assert (r.holiday_weeks, r.other_weeks) == (1, 3)
    assert r.mean_holiday_week == 1.0
    assert r.mean_other_week == (3 + 0 + 2) / 3
