"""CSV round trips keep text unchanged: Thai, commas, quotes, newlines, outer spaces, empty text."""

from __future__ import annotations

import os
import tempfile

from geoenrich import schemas
from geoenrich.functions import columns as C
from geoenrich.plans import features
from geoenrich.sources import tables

# Made-up area names for the test, chosen to be awkward in CSV.
AREAS = ["เขตบางรัก ", ' "quoted", with comma', "line one\nline two", "", None, "ถนน, ทางเท้า"]


def test_export_and_scan_round_trip(spark):
    rows = [(2024, 15, None, 13.7, 100.6, a, a, "P", ["ถนน", "ทางเท้า"]) for a in AREAS]
    df = spark.createDataFrame(rows, schemas.CLEAN_REPORTS)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "clean")
    tables.export_csv(df, out)
    text_schema = "year int, week int, date date, lat double, long double, subdistrict string, " \
                  "district string, province string, type_array string"
    back = tables.scan_csv(spark, out, text_schema).collect()
    assert sorted((r.subdistrict is None, r.subdistrict or "") for r in back) == \
        sorted((a is None, a or "") for a in AREAS)
    assert {r.type_array for r in back} == {"[ถนน, ทางเท้า]"}
    assert {(r.year, r.week, r.lat) for r in back} == {(2024, 15, 13.7)}


def test_exports_are_split_into_files_of_bounded_size(spark):
    df = spark.range(25).selectExpr("id", "concat('line one\\nline ', id) as v").coalesce(1)
    for single, files in ((False, 3), (True, 1)):
        out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "rows")
        tables.export_csv(df, out, single_file=single, rows_per_file=10)
        assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == files
        assert sorted(tables.scan_csv(spark, out, df.schema).collect()) == sorted(df.collect())


def test_append_keeps_earlier_batches(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "log")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    tables.append_csv(df, out)
    tables.append_csv(df, out)
    assert tables.scan_csv(spark, out, "k int, v string").count() == 2


def test_two_stage_features_through_csv_equal_parquet(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        via_csv = features.enrich_clean_reports(spark, data_dir, fmt="csv")
        via_parquet = features.enrich_clean_reports(spark, data_dir)
        a = sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in via_csv.collect())
        b = sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in via_parquet.collect())
        assert a == b and len(a) > 0


def test_parse_label_list(spark):
    df = spark.createDataFrame([("[ถนน, ทางเท้า]",), ("[PM2.5]",), ("[]",), (None,)], "t string")
    assert [r[0] for r in df.select(C.parse_label_list("t")).collect()] == [["ถนน", "ทางเท้า"], ["PM2.5"], [], None]
