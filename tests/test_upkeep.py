"""Repaired reports, suggested labels and the effect of new side tables, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from geoenrich import schemas
from geoenrich.operators import repair, suggest
from geoenrich.plans import upkeep

GOOD = dict(type="{ถนน}", coords="100.6,13.7", subdistrict="s", district="d", province="p", timestamp="2024-04-10 01:00")


def reports(spark, *changes: dict):
    rows = [{"ticket_id": str(i), **GOOD, **change} for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r.get(n) for n in schemas.ISSUE_REPORTS.fieldNames()) for r in rows], schemas.ISSUE_REPORTS)


def test_repairs(spark):
    raw = reports(
        spark, {}, {"subdistrict": "r"}, {"subdistrict": "r"}, {"subdistrict": "q"}, {"subdistrict": "q"},
        {"timestamp": "30/04/2024 23:59"}, {"timestamp": "31/04/2024 10:00"}, {"timestamp": "30/04/2024 24:00"},
        {"timestamp": "01/09/2022 10:00"}, {"type": "{ pm2.5 ,ถนน}"}, {"type": "{pm2.5,other}"}, {"type": "{}"},
        {"district": None}, {"subdistrict": "https://x", "district": None, "type": "{ถนน }", "timestamp": "02/05/2024 00:00"},
        {"district": None, "coords": "0,0"}, {"district": None, "coords": "100.9,13.7"}, {"district": None, "coords": None},
        {"coords": "0,0"})
    found = {r.ticket_id: (r.date, r.subdistrict, r.district, r.type_array, r.repairs) for r in repair.recover_rejected(raw).collect()}
    day = dt.date(2024, 4, 10)
    assert found == {
        "5": (dt.date(2024, 4, 30), "s", "d", ["ถนน"], ["date"]),
        "9": (day, "s", "d", ["PM2.5", "ถนน"], ["labels"]),
        "12": (day, "q", "d", ["ถนน"], ["areas"]),  # q and r are equally frequent there
        "13": (dt.date(2024, 5, 2), "q", "d", ["ถนน"], ["date", "labels", "areas"])}


def made_up_reports(spark, test_label: str):
    """Reports made up for the test, whose comment tells their label; those of the last days carry ``test_label``."""
    rows = []
    for i in range(200):
        wet = i % 5 < 2
        label = ("น้ำท่วม" if wet else "ถนน") if i < 160 else test_label
        rows.append({"type": f"{{{label}}}", "comment": "water everywhere" if wet else "hole in the road",
                     "timestamp": f"2024-{1 + i // 20:02}-{1 + i % 20:02} 10:00"})
    return reports(spark, *rows, {"type": None, "comment": "much water"}, {"type": "{}", "comment": "a road hole"},
                   {"type": "{}", "comment": None}, {"type": "{}", "district": None}, {"type": "{other}"})


def test_suggestions_follow_the_text_and_ignore_test_labels(spark):
    first = {r.ticket_id: r for r in suggest.suggest_labels(made_up_reports(spark, "ถนน")).collect()}
    again = {r.ticket_id: r for r in suggest.suggest_labels(made_up_reports(spark, "สะพาน")).collect()}
    assert set(first) == {str(i) for i in range(160, 203)}
    assert {k: r.suggested_label for k, r in first.items()} == {k: r.suggested_label for k, r in again.items()}
    assert [first[k].suggested_label for k in ("200", "201")] == ["น้ำท่วม", "ถนน"]
    assert first["200"].actual_labels is None and again["160"].actual_labels == ["สะพาน"]
    assert all(first[str(i)].suggested_label == ("น้ำท่วม" if i % 5 < 2 else "ถนน") for i in range(160, 200))


def test_features_for_suggestions_are_computed_once(spark):
    files = suggest.suggest_labels(made_up_reports(spark, "ถนน")).inputFiles()
    assert files and all("/suggest_labels/" in f for f in files)


def test_suggestions_without_labelled_reports(spark):
    (row,) = suggest.suggest_labels(reports(spark, {"type": None})).collect()
    assert row.actual_labels is None and row.suggested_label
    assert suggest.suggest_labels(reports(spark, {}).limit(0)).count() == 0


def test_refresh_impact(spark):
    clean = spark.createDataFrame(
        [(2024, 15, dt.date(2024, 4, d), 13.7, 100.6, who, "d", "p", ["ถนน"]) for d in (8, 9, 10, 11) for who in "abb"],
        schemas.CLEAN_REPORTS)

    def side(holiday: str, rain: float, pm25: dict[int, list[float]]):
        return (spark.createDataFrame([(holiday,)], "holiday_date string"),
                spark.createDataFrame([(13.7, 100.6, dt.date(2024, 4, 9), rain)],
                                      "rounded_lat double, rounded_lon double, date date, precipitation_mm double"),
                spark.createDataFrame([(13.7, 100.6, dt.date(2024, 4, d), v) for d, values in pm25.items() for v in values],
                                      "rounded_lat double, rounded_lon double, date date, pm2_5 double"))

    old = side("2024-04-13", 1.0, {8: [5.0], 9: [7.0, 9.0], 10: [5.0]})
    new = side("2024-06-01", 2.0, {9: [9.01], 10: [5.02], 11: [1.0]})
    (row,) = upkeep.refresh_impact(clean, old, new).collect()
    # Two different reports a day: the 8th vanishes, the 11th appears, the 9th and 10th stay.
    assert tuple(row) == (13.7, 100.6, 4, 2, 2, 4, 4, 2)
