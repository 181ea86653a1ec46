"""Jobs that find patterns in clean reports over time and space. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions import columns as C
from geoenrich.operators import cells as cell_ops
from geoenrich.operators import enrich
from geoenrich.plans import sql_fragments as Q
from geoenrich.plans.coverage import ON_EARTH
from geoenrich.plans.features import clean_frame
from geoenrich.plans.weather import CELL
from geoenrich.sources.storage import new_output_dir, output_path
from geoenrich.sources.tables import read_table

# --- report_episodes ---------------------------------------------------------------------------

EPISODE_GAP_DAYS = 7

REPORT_EPISODES_SQL = f"""
WITH r AS (SELECT rounded_lat, rounded_lon, date, unnest(list_distinct(type_array)) AS label
  FROM ({Q.CLEAN_CELLS_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL),
s AS (SELECT *, coalesce(date - lag(date) OVER w > {EPISODE_GAP_DAYS}, true)::INT AS starts
  FROM r WINDOW w AS (PARTITION BY rounded_lat, rounded_lon, label ORDER BY date)),
e AS (SELECT *, sum(starts) OVER (PARTITION BY rounded_lat, rounded_lon, label ORDER BY date) AS episode FROM s)
SELECT rounded_lat, rounded_lon, label, min(date) AS start_date, max(date) AS end_date,
  count(*)::BIGINT AS reports, count(DISTINCT date)::BIGINT AS report_days
FROM e GROUP BY rounded_lat, rounded_lon, label, episode
"""


def report_episodes(spark: SparkSession, data_dir: str, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Reports of one label in one cell, grouped into episodes with no more than ``gap_days`` between report dates.

    Reports are counted per day first. However many reports a cell has, its episodes are then found among a row
    for each day.
    """
    key = [*CELL, "label"]
    daily = cell_ops.located(clean_frame(spark, data_dir)).select(
        *CELL, "date", F.explode(F.array_distinct("type_array")).alias("label")).groupBy(*key, "date").agg(
        F.count(F.lit(1)).alias("reports"))
    order = Window.partitionBy(*key).orderBy("date")
    starts = F.coalesce(F.datediff("date", F.lag("date").over(order)) > gap_days, F.lit(True)).cast("int")
    numbered = daily.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(order))
    return numbered.groupBy(*key, "episode").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.sum("reports").alias("reports"),
        F.count(F.lit(1)).alias("report_days")).drop("episode")


# --- dense_report_cells ------------------------------------------------------------------------

FALSE_DISCOVERY_RATE = 0.05


@F.arrow_udf(T.DoubleType())
def upper_tail(z: pa.Array) -> pa.Array:
    """The chance that a standard normal value is at least ``z``; 1 for null."""
    return pa.array([1.0 if v is None else math.erfc(v / math.sqrt(2)) / 2 for v in z.to_pylist()], pa.float64())


def neighbourhood_scores(cells: DataFrame) -> DataFrame:
    """Add ``nearby_reports`` and ``z_score`` (Getis-Ord Gi*) to the cells of a grid with their ``reports``.

    A cell's neighbourhood are the cells at most one step away, itself included. Every cell adds its reports to
    the nine neighbourhoods it lies in, so no pairs of cells are formed.
    """
    total = cells.agg(F.count(F.lit(1)).alias("n"), F.avg("reports").alias("m"), F.stddev_pop("reports").alias("s")).first()
    n, mean, spread = total["n"], total["m"] or 0.0, total["s"] or 0.0
    x, y = (F.round(F.col(c) * 100).cast("long") for c in CELL)
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    spreading = cells.select(x.alias("x"), y.alias("y"), "reports", F.explode(steps).alias("dx")).withColumn("dy", F.explode(steps))
    own = F.max(F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("reports")))
    sums = spreading.groupBy((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y")).agg(
        own.alias("reports"), F.sum("reports").alias("nearby_reports"), F.count(F.lit(1)).alias("k")).where("reports IS NOT NULL")
    divisor = F.lit(spread) * F.sqrt(F.col("k") * (n - F.col("k")) / F.lit(max(n - 1, 1)))
    score = F.when(divisor > 0, (F.col("nearby_reports") - F.col("k") * mean) / divisor)
    return sums.select((F.col("x") / 100).alias(CELL[0]), (F.col("y") / 100).alias(CELL[1]), "reports", "nearby_reports",
                       score.alias("z_score"))


def significant_limit(scored: DataFrame, p_col: str, rate: float = FALSE_DISCOVERY_RATE) -> float:
    """The largest p value that counts as significant by the procedure of Benjamini and Hochberg.

    Of n values, the r smallest are significant for the largest r whose r-th value is at most ``rate * r / n``.
    Counting the values up to ``rate``, then up to ``rate`` times the share that was found, and so on, ends at
    that r without ranking the values.
    """
    n = found = scored.count()
    while found:
        within = scored.where(F.col(p_col) <= rate * found / n).count()
        if within == found:
            break
        found = within
    return rate * found / n if found else -1.0


def dense_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells with the reports around them, and whether these are more than chance would give."""
    cells = cell_ops.report_cells(clean_frame(spark, data_dir)).where(f"{ON_EARTH} AND NOT (rounded_lat = 0 AND rounded_lon = 0)")
    path = output_path(new_output_dir(spark, "dense_report_cells"), "cells")
    cells.write.parquet(path)
    scored = neighbourhood_scores(spark.read.parquet(path)).withColumn("p", upper_tail("z_score"))
    path = output_path(new_output_dir(spark, "dense_report_cells"), "scores")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    return scored.withColumn("significant", F.col("p") <= significant_limit(scored, "p")).drop("p")


# --- forecast_district_reports -----------------------------------------------------------------

TEST_WEEKS = 8
MEAN_WEEKS = (1, 2, 4, 8, 16, 32)   # past weeks whose mean a forecast may be
JUDGED_WEEKS = 26                   # past weeks that decide which forecast is used


def weekly_forecasts(weekly: DataFrame, holiday_weeks: DataFrame, last_week) -> DataFrame:
    """Forecast each district's reports one week ahead, for every week up to ``last_week``.

    ``weekly`` has the ``reports`` of each ``district`` and ``week_start``; weeks without any may be absent.
    Candidates are means over the past weeks of several lengths, as they are and scaled by how weeks with or without
    holidays have differed before. For each week the candidate is used that came closest, over all districts, in the
    weeks before. No forecast sees reports of its own or a later week.
    """
    until = weekly.where(F.col("week_start") <= F.lit(last_week))
    weeks = until.groupBy("district").agg(F.min("week_start").alias("first")).select(
        "district", F.explode(F.sequence("first", F.lit(last_week), F.expr("interval 7 days"))).alias("week_start"))
    full = weeks.join(until, ["district", "week_start"], "left").fillna(0, ["reports"])

    # How much holiday weeks, and others, differ from the mean of the weeks before: one row per week of the calendar.
    calendar = Window.orderBy("week_start")
    alike = Window.partitionBy("holiday").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    totals = full.groupBy("week_start").agg(F.sum("reports").alias("total")).join(
        holiday_weeks.select("week_start", F.lit(True).alias("holiday")), "week_start", "left").fillna(False, ["holiday"])
    ratio = F.col("total") / F.when(F.col("usual") > 0, F.col("usual"))
    effect = totals.withColumn("usual", F.avg("total").over(calendar.rowsBetween(-4, -1))).withColumn("ratio", ratio).select(
        "week_start", F.when(F.count("ratio").over(alike) >= 4, F.avg("ratio").over(alike)).otherwise(1.0).alias("effect"))

    past = Window.partitionBy("district").orderBy("week_start")
    means = [F.coalesce(F.avg("reports").over(past.rowsBetween(-k, -1)), F.lit(0.0)) for k in MEAN_WEEKS]
    tried = full.withColumn("means", F.array(*means)).join(effect, "week_start").withColumn(
        "forecasts", F.concat("means", F.transform("means", lambda m: m * F.col("effect"))))
    errors = tried.select("week_start", "reports", F.posexplode("forecasts").alias("candidate", "forecast")).groupBy(
        "candidate", "week_start").agg(F.sum((F.col("forecast") - F.col("reports")) ** 2).alias("error"))
    judged = Window.partitionBy("candidate").orderBy("week_start").rowsBetween(-JUDGED_WEEKS, -1)
    best = errors.withColumn("past", F.coalesce(F.sum("error").over(judged), F.lit(0.0))).groupBy("week_start").agg(
        F.min_by("candidate", F.struct("past", "candidate")).alias("best"))
    return tried.join(best, "week_start").select(
        "district", "week_start", F.col("reports").alias("actual_reports"),
        F.get("forecasts", F.col("best")).alias("predicted_reports"))


def forecast_district_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each district's reports against what came, for the eight weeks before the latest one."""
    week: Column = C.week_bucket("date").alias("week_start")
    path = output_path(new_output_dir(spark, "forecast_district_reports"), "weekly")
    clean_frame(spark, data_dir).groupBy("district", week).agg(F.count(F.lit(1)).alias("reports")).write.parquet(path)
    weekly = spark.read.parquet(path)
    latest = weekly.agg(F.max("week_start").alias("w")).select(
        F.date_sub("w", 7).alias("last"), F.date_sub("w", 7 * TEST_WEEKS).alias("first")).first()
    known = weekly.where(F.col("week_start") < F.lit(latest["first"])).select("district").distinct()
    holidays = enrich.holiday_week_buckets(read_table(spark, data_dir, "holiday_calendar"))
    return weekly_forecasts(weekly, holidays, latest["last"]).where(F.col("week_start") >= F.lit(latest["first"])).join(
        known, "district", "left_semi")
