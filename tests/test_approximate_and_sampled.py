"""Queries whose rows are not fixed: checked against the properties they promise."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geoenrich.functions import columns as C
from geoenrich.plans import feature_stats, features, reports


def test_latest_reports(spark, sf001):
    clean = features.clean_frame(spark, sf001)
    got = reports.latest_reports(spark, sf001).collect()
    assert len(got) == min(20, clean.count())
    dates = sorted((r.date for r in got), reverse=True)
    all_dates = sorted((r.date for r in clean.select("date").collect()), reverse=True)
    assert dates == all_dates[:len(dates)]
    clean_rows = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in clean.collect()}
    assert all(tuple(tuple(v) if isinstance(v, list) else v for v in r) in clean_rows for r in got)


def test_sample_cells_reproducible_and_distinct(spark, sf001):
    a = [tuple(r) for r in reports.sample_cells(spark, sf001).collect()]
    b = [tuple(r) for r in reports.sample_cells(spark, sf001).collect()]
    assert a == b and len(set(a)) == len(a) == 2
    cells = {tuple(r)[:2] for r in reports.report_cells(spark, sf001).collect()}
    assert set(a) <= cells
    assert reports.sample_cells(spark, sf001, seed=1).count() == 2


def test_approx_cells_within_five_percent(spark, sf001):
    clean = features.clean_frame(spark, sf001).filter(F.col("lat").isNotNull() & F.col("long").isNotNull())
    exact = {r.district: r.n for r in clean.groupBy("district").agg(
        F.countDistinct(C.snap_to_grid("lat"), C.snap_to_grid("long")).alias("n")).collect()}
    got = {r.district: r.approx_cells for r in reports.approx_cells_by_district(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_rank(spark, sf001):
    feats = features.features_frame(spark, sf001).select("district", "pm2_5").collect()
    by = {}
    for r in feats:
        by.setdefault(r.district, []).append(r.pm2_5)
    got = {r.district: r for r in feature_stats.approx_pm25_quantiles(spark, sf001).collect()}
    assert set(got) == set(by)

    def exact_q(vals, q):
        k = max(1, math.ceil(q * len(vals)))
        return vals[k - 1]

    for d, vals in by.items():
        vals.sort()
        for q, v in ((0.5, got[d].median_pm2_5), (0.9, got[d].p90_pm2_5)):
            lo, hi = exact_q(vals, max(q - 0.01, 0)), exact_q(vals, min(q + 0.01, 1))
            assert lo <= v <= hi
