"""Run one job from the command line and write its result as Parquet.

    python -m geoenrich build_features --data-dir /data/input --out /data/features
    spark-submit --py-files geoenrich.zip geoenrich/__main__.py build_features \
        --data-dir hdfs:///data/input --out hdfs:///data/features

The Spark session comes from the environment (``spark-submit`` settings, or local mode).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from geoenrich.plans import acquire, acquired, coverage, feature_stats, features, holidays, models, patterns, reports, upkeep, weather
from geoenrich.streaming import consumers, surges
from geoenrich.streaming import reports as stream_reports

JOBS = {
    **{name: getattr(features, name) for name in (
        "clean_reports", "report_stage_counts", "quarantine_reports", "build_features",
        "enrich_clean_reports", "export_features_csv", "holiday_week_reports")},
    **{name: getattr(reports, name) for name in (
        "collapse_duplicate_reports", "report_cells", "weekly_cell_report_counts",
        "label_counts_by_district_month", "label_cooccurrence", "top_labels_by_district",
        "label_multi_hot", "fit_label_vocabulary", "latest_reports", "sample_cells", "request_urls",
        "approx_cells_by_district", "reports_without_pm25", "district_monthly_trend",
        "ticket_latest_state", "district_resolution_days", "label_trend_by_quarter",
        "district_label_share_shift")},
    **{name: getattr(weather, name) for name in (
        "dedupe_rain_log", "dedupe_pm25_log", "pm25_city_daily", "pm25_monthly_cell_stats",
        "rain_monthly_totals", "weather_coverage", "cell_daily_weather", "log_value_conflicts",
        "report_rain_lookback", "cell_rain_lookback_panel", "decode_cell_messages",
        "repeated_cell_messages", "payload_rejects", "hourly_pm25_readings", "daily_rain_readings",
        "backfill_pm25", "backfill_rainfall", "pm25_hour_of_day_profile", "latest_cache_values",
        "cell_rain_pm25_correlation", "cell_pm25_exceedance_days", "report_weather_lag_profile")},
    **{name: getattr(acquired, name) for name in ("features_from_fetched_weather", "append_weather_csv_logs")},
    **{name: getattr(coverage, name) for name in ("plan_weather_requests", "fill_pm25_from_nearest_cell")},
    **{name: getattr(patterns, name) for name in (
        "report_episodes", "dense_report_cells", "forecast_district_reports")},
    **{name: getattr(upkeep, name) for name in (
        "recover_rejected_reports", "feature_refresh_impact", "suggest_missing_labels")},
    **{name: getattr(holidays, name) for name in (
        "holiday_table_rows", "holiday_calendar", "holiday_week_buckets")},
    **{name: getattr(feature_stats, name) for name in (
        "label_weather_profile", "holiday_label_share", "feature_fill_rates", "cell_week_features",
        "approx_pm25_quantiles", "publish_cells", "cell_holiday_lift")},
    **{name: getattr(models, name) for name in ("train_label_model", "report_hotspot_clusters")},
    **{name: getattr(acquire, name) for name in ("fetch_cell_series", "fetch_holiday_pages")},
    **{name: getattr(stream_reports, name) for name in (
        "stream_clean_reports", "stream_daily_label_counts", "stream_new_cells", "stream_build_features")},
    **{name: getattr(consumers, name) for name in (
        "stream_pm25", "stream_rainfall", "stream_fan_out", "stream_latest_cache")},
    "stream_report_surges": surges.stream_report_surges,
}


def jobs() -> dict:
    """Every job that takes ``(spark, data_dir)``, by name."""
    return dict(JOBS)


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="geoenrich", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--data-dir", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="new folder for the result (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"geoenrich-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
