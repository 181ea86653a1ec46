"""Episodes, dense cells and forecasts on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from geoenrich import schemas
from geoenrich.plans import patterns

START = dt.date(2023, 1, 2)


@pytest.fixture
def reports(spark, tmp_path):
    """Write clean reports, given as (coords, labels, date, district), as a report export."""
    def write(rows, name="data"):
        names = schemas.ISSUE_REPORTS.fieldNames()
        full = [{"ticket_id": str(i), "type": labels, "coords": coords, "subdistrict": "s", "district": district, "province": "p",
                 "timestamp": f"{date} 08:00:00", "state": "x", "count_reopen": 0} for i, (coords, labels, date, district) in enumerate(rows)]
        folder = tmp_path / name
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], schemas.ISSUE_REPORTS).write.parquet(
            str(folder / "issue_reports.parquet"))
        spark.createDataFrame([("2023-4-13", "New year")], schemas.HOLIDAY_CALENDAR).write.parquet(str(folder / "holiday_calendar.parquet"))
        return str(folder)
    return write


def test_episodes_end_after_seven_days(spark, reports):
    days = ["2024-05-09", "2024-05-01", "2024-05-01", "2024-05-17", "2024-05-24", "2024-05-31"]
    rows = [("100.5,13.7", "{ถนน,ถนน}", d, "d") for d in days] + [("100.5,13.7", "{ถนน,คลอง}", "2024-05-08", "d")]
    got = {(r.label, str(r.start_date), str(r.end_date), r.reports, r.report_days)
           for r in patterns.report_episodes(spark, reports(rows)).collect()}
    # 8 May joins 1 and 9 May; 17 May comes 8 days later; 7 days apart stay together for two weeks.
    assert got == {("ถนน", "2024-05-01", "2024-05-09", 4, 3), ("ถนน", "2024-05-17", "2024-05-31", 3, 3),
                   ("คลอง", "2024-05-08", "2024-05-08", 1, 1)}


def test_dense_cells_match_brute_force(spark, reports):
    draw = random.Random(1)
    cells = {(1370 + draw.randrange(25), 10050 + draw.randrange(25)): draw.randint(1, 4) for _ in range(220)}
    cells.update({(1380 + i, 10060 + j): 25 for i in range(2) for j in range(2)})  # planted cluster
    rows = [(f"{y / 100},{x / 100}", "{ถนน}", "2024-05-01", "d") for (x, y), n in cells.items() for _ in range(n)]
    rows += [("0,0", "{ถนน}", "2024-05-01", "d")] * 50 + [("200,13", "{ถนน}", "2024-05-01", "d")]
    got = {(round(r.rounded_lat * 100), round(r.rounded_lon * 100)): r for r in patterns.dense_report_cells(spark, reports(rows)).collect()}
    assert set(got) == set(cells)
    n, m, s = len(cells), statistics.mean(cells.values()), statistics.pstdev(cells.values())
    p = {}
    for x, y in cells:
        near = [cells[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in cells]
        k = len(near)
        z = (sum(near) - k * m) / (s * math.sqrt(k * (n - k) / (n - 1)))
        assert (got[x, y].nearby_reports, got[x, y].reports) == (sum(near), cells[x, y])
        assert got[x, y].z_score == pytest.approx(z)
        p[x, y] = 1 - statistics.NormalDist().cdf(z)
    ordered = sorted(p.values())
    last = max((r for r in range(1, n + 1) if ordered[r - 1] <= 0.05 * r / n), default=0)
    assert {c for c, r in got.items() if r.significant} == {c for c in p if last and p[c] <= ordered[last - 1]}
    assert all(got[1380 + i, 10060 + j].significant for i in range(2) for j in range(2))


def test_one_cell_is_never_dense(spark, reports):
    (row,) = patterns.dense_report_cells(spark, reports([("100.5,13.7", "{ถนน}", "2024-05-01", "d")])).collect()
    assert (row.nearby_reports, row.z_score, row.significant) == (1, None, False)


def test_forecasts_beat_last_week_and_do_not_look_ahead(spark, reports):
    draw = random.Random(8)
    rows = [("100.5,13.7", "{ถนน}", START + dt.timedelta(7 * week + draw.randrange(5)), district)
            for week in range(40) for district, level in (("a", 12), ("b", 5), (" b", 1)) for _ in range(draw.randint(0, 2 * level))]
    last = START + dt.timedelta(7 * 39)
    rows += [("100.5,13.7", "{ถนน}", last, "a"), ("100.5,13.7", "{ถนน}", last - dt.timedelta(7), "new")]
    got = {(r.district, r.week_start): r for r in patterns.forecast_district_reports(spark, reports(rows)).collect()}
    weeks = [last - dt.timedelta(7 * k) for k in range(8, 0, -1)]
    assert set(got) == {(d, w) for d in ("a", "b", " b") for w in weeks}
    counts = {k: sum(1 for r in rows if r[3] == k[0] and 0 <= (r[2] - k[1]).days < 6) for d in ("a", "b", " b")
              for w in [weeks[0] - dt.timedelta(7), *weeks] for k in [(d, w)]}
    assert all(r.actual_reports == counts[k] and r.predicted_reports >= 0 for k, r in got.items())
    error = sum((r.predicted_reports - r.actual_reports) ** 2 for r in got.values())
    assert error <= sum((counts[d, w - dt.timedelta(7)] - r.actual_reports) ** 2 for (d, w), r in got.items())

    fewer = [r for r in rows if r[2] < weeks[4] or r[2] >= last]
    again = {(r.district, r.week_start): r.predicted_reports for r in patterns.forecast_district_reports(spark, reports(fewer, "fewer")).collect()}
    assert all(again[k] == r.predicted_reports for k, r in got.items() if k[1] <= weeks[4])
