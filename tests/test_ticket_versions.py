"""Latest ticket versions and days to resolution, on made-up ticket histories."""

from __future__ import annotations

import os
import tempfile

from geoenrich import config, schemas
from geoenrich.plans import reports

DONE = config.FINISHED_STATE


def _row(ticket, district, created, state, reopen, last):
    # Made-up ticket version for the test.
    return (ticket, "{ถนน}", None, None, None, None, "100.5,13.7", None, "S", district, "P",
            created, state, None, reopen, last)


def test_resolution_days_use_latest_finished_versions(spark):
    data_dir = tempfile.mkdtemp(prefix="tickets-")
    rows = [
        _row("t1", "A", "2024-01-01 08:00:00.0+00", "open", 0, "2024-01-03 08:00:00.0+00"),
        _row("t1", "A", "2024-01-01 08:00:00.0+00", DONE, 1, "2024-01-11 08:00:00.0+00"),
        _row("t1", "A", "2024-01-01 08:00:00.0+00", DONE, 1, "2024-01-11 08:00:00.0+00"),
        _row("t2", "A", "2024-02-01 08:00:00.0+00", DONE, 0, "2024-02-05 08:00:00.0+00"),
        _row("t3", "A", "2024-03-01 08:00:00.0+00", DONE, 0, "2024-03-02 08:00:00.0+00"),
        _row("t3", "A", "2024-03-01 08:00:00.0+00", "open", 1, "2024-03-09 08:00:00.0+00"),
        _row("t4", None, "2024-04-01 08:00:00.0+00", DONE, 0, "2024-04-04 08:00:00.0+00"),
        _row("t5", "B", "2024-05-09 08:00:00.0+00", DONE, 0, "2024-05-01 08:00:00.0+00"),
        _row("t6", "B", "not a date", DONE, 0, "2024-05-01 08:00:00.0+00"),
    ]
    spark.createDataFrame(rows, schemas.ISSUE_REPORTS).write.parquet(os.path.join(data_dir, "issue_reports.parquet"))
    latest = {r.ticket_id: r for r in reports.ticket_latest_state(spark, data_dir).collect()}
    assert (latest["t1"].state, latest["t1"].versions, latest["t1"].rows) == (DONE, 2, 3)
    assert latest["t3"].state == "open"
    got = {r.district: (r.tickets, r.mean_days, r.max_days)
           for r in reports.district_resolution_days(spark, data_dir).collect()}
    assert got == {"A": (2, 7.0, 10), None: (1, 3.0, 3)}
