"""Jobs that summarise the feature table and publish report cells. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions import columns as C
from geoenrich.operators import cells as cell_ops
from geoenrich.operators import enrich
from geoenrich.operators import labels as label_ops
from geoenrich.operators import messages
from geoenrich.plans import sql_fragments as Q
from geoenrich.plans.features import clean_frame, features_frame
from geoenrich.sources.storage import new_output_dir, output_path
from geoenrich.sources.tables import read_table
from geoenrich.sources.topic import write_cell_messages

CELL = ["rounded_lat", "rounded_lon"]

_FEATURE_LABELS_SQL = f"""
SELECT *, unnest(list_distinct(type_array)) AS label FROM ({Q.FEATURES_SQL})
"""


def _feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_ops.explode_distinct_labels(features_frame(spark, data_dir))


# --- label_weather_profile ---------------------------------------------------------------------

LABEL_WEATHER_PROFILE_SQL = f"""
SELECT label, count(*)::BIGINT AS rows, avg(avg_precipitation_7days) AS mean_precipitation, avg(pm2_5) AS mean_pm2_5
FROM ({_FEATURE_LABELS_SQL}) GROUP BY label
"""


def label_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lookback rainfall and PM2.5 of the feature rows carrying each label."""
    return _feature_labels(spark, data_dir).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("avg_precipitation_7days").alias("mean_precipitation"),
        F.avg("pm2_5").alias("mean_pm2_5"))


# --- holiday_label_share -----------------------------------------------------------------------

HOLIDAY_LABEL_SHARE_SQL = f"""
SELECT label, count(*)::BIGINT AS rows, count(*) FILTER (WHERE holiday_this_week)::BIGINT AS holiday_rows,
  count(*) FILTER (WHERE holiday_this_week) / count(*) AS holiday_share
FROM ({_FEATURE_LABELS_SQL}) GROUP BY label
"""


def holiday_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label's feature rows that fall in holiday weeks."""
    agg = _feature_labels(spark, data_dir).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("holiday_this_week").alias("holiday_rows"))
    return agg.withColumn("holiday_share", F.col("holiday_rows") / F.col("rows"))


# --- feature_fill_rates ------------------------------------------------------------------------

FEATURE_FILL_RATES_SQL = f"""
SELECT {Q.WEEK_START.format(d='date')} AS week_start, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE rain_rows = 0)::BIGINT AS no_rain_rows,
  count(*) FILTER (WHERE pm25_missing)::BIGINT AS null_pm_rows
FROM ({Q.FEATURES_WITH_INDICATORS_SQL}) GROUP BY 1
"""


def feature_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of feature rows whose rainfall or PM2.5 is a filled zero, not a measurement."""
    feats = features_frame(spark, data_dir, with_indicators=True)
    return feats.groupBy(C.week_bucket("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("rain_rows") == 0).alias("no_rain_rows"),
        F.count_if("pm25_missing").alias("null_pm_rows"))


# --- cell_week_features ------------------------------------------------------------------------

CELL_WEEK_FEATURES_SQL = f"""
SELECT {Q.cell('lat')} AS rounded_lat, {Q.cell('long')} AS rounded_lon, {Q.WEEK_START.format(d='date')} AS week_start,
  count(*)::BIGINT AS reports, bool_or(holiday_this_week) AS holiday_week,
  avg(avg_precipitation_7days) AS mean_precipitation, avg(pm2_5) AS mean_pm2_5
FROM ({Q.FEATURES_SQL}) GROUP BY 1, 2, 3
"""


def cell_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows aggregated per grid cell and week bucket."""
    feats = cell_ops.with_cell(features_frame(spark, data_dir))
    return feats.groupBy("rounded_lat", "rounded_lon", C.week_bucket("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.bool_or("holiday_this_week").alias("holiday_week"),
        F.avg("avg_precipitation_7days").alias("mean_precipitation"), F.avg("pm2_5").alias("mean_pm2_5"))


# --- approx_pm25_quantiles ---------------------------------------------------------------------

def approx_pm25_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of feature-row PM2.5 per district.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about ``1 / accuracy``),
    merged map-side, so a large district never gathers its rows in one place.
    """
    q = F.percentile_approx("pm2_5", [0.5, 0.9], accuracy)
    return (features_frame(spark, data_dir).groupBy("district").agg(q.alias("_q"))
            .select("district", F.col("_q")[0].alias("median_pm2_5"), F.col("_q")[1].alias("p90_pm2_5")))


# --- publish_cells -----------------------------------------------------------------------------

PUBLISH_CELLS_SQL = f"""
SELECT rounded_lat AS lat, rounded_lon AS lon,
  encode('{{"lat":' || rounded_lat::VARCHAR || ',"lon":' || rounded_lon::VARCHAR || '}}') AS value
FROM (SELECT DISTINCT rounded_lat, rounded_lon FROM ({Q.CLEAN_CELLS_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL)
"""


def publish_cells(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish one unkeyed message per distinct report cell to the cell topic (a folder by default).

    Returns the published messages read back from the topic, with the cell decoded from each value.
    """
    msgs = cell_ops.cell_messages(cell_ops.distinct_cells(clean_frame(spark, data_dir)))
    path = topic_path or output_path(new_output_dir(spark, "publish_cells"), "cell_topic")
    write_cell_messages(msgs, path)
    published = spark.read.parquet(path)
    lat, lon, _ = messages.decode_cell(F.col("value"))
    return published.select(lat.alias("lat"), lon.alias("lon"), "value")


# --- cell_holiday_lift -------------------------------------------------------------------------

CELL_HOLIDAY_LIFT_SQL = f"""
WITH located AS (SELECT rounded_lat, rounded_lon, {Q.WEEK_START.format(d='date')} AS week_start
                 FROM ({Q.CLEAN_CELLS_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL),
counts AS (SELECT rounded_lat, rounded_lon, week_start, count(*) AS n FROM located GROUP BY ALL),
span AS (SELECT rounded_lat, rounded_lon, min(week_start) AS lo, max(week_start) AS hi FROM counts GROUP BY ALL),
weeks AS (SELECT rounded_lat, rounded_lon, w::DATE AS week_start
          FROM span, generate_series(lo, hi, INTERVAL 7 DAY) g(w)),
hol AS (SELECT DISTINCT {Q.WEEK_START.format(d='hd')} AS ws FROM ({Q.HOLIDAY_DATES_SQL}) WHERE hd IS NOT NULL),
panel AS (SELECT w.rounded_lat, w.rounded_lon, w.week_start, coalesce(c.n, 0) AS n,
                 w.week_start IN (SELECT ws FROM hol) AS holiday
          FROM weeks w LEFT JOIN counts c USING (rounded_lat, rounded_lon, week_start))
SELECT rounded_lat, rounded_lon,
  count(*) FILTER (WHERE holiday)::BIGINT AS holiday_weeks,
  count(*) FILTER (WHERE NOT holiday)::BIGINT AS other_weeks,
  avg(n) FILTER (WHERE holiday) AS mean_holiday_week,
  avg(n) FILTER (WHERE NOT holiday) AS mean_other_week
FROM panel GROUP BY ALL
"""


def cell_holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell, mean weekly clean reports in holiday weeks against other weeks.

    Weeks run Sunday to Saturday (named by their Monday) from the cell's first to its last report
    week; weeks without reports count as zero. The week axis is generated per cell (a bounded
    ``sequence``), and the holiday flags come from the size-checked broadcast of the calendar.
    """
    located = cell_ops.located(clean_frame(spark, data_dir)).withColumn("week_start", C.week_bucket("date"))
    counts = located.groupBy(*CELL, "week_start").agg(F.count(F.lit(1)).alias("n"))
    span = counts.groupBy(*CELL).agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = span.select(*CELL, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    panel = weeks.join(counts, [*CELL, "week_start"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    holidays = read_table(spark, data_dir, "holiday_calendar")
    panel = enrich.flag_weeks(panel.withColumn("date", F.col("week_start")), enrich.week_flags(holidays),
                              flag="holiday").drop("date")
    return panel.groupBy(*CELL).agg(
        F.count_if("holiday").alias("holiday_weeks"), F.count_if(~F.col("holiday")).alias("other_weeks"),
        F.avg(F.when(F.col("holiday"), F.col("n"))).alias("mean_holiday_week"),
        F.avg(F.when(~F.col("holiday"), F.col("n"))).alias("mean_other_week"))
