"""Jobs about weather that report cells lack: what to fetch next, and what nearby cells can stand in for.

Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich import config
from geoenrich.functions import columns as C
from geoenrich.operators import cells as cell_ops
from geoenrich.operators import series
from geoenrich.plans import sql_fragments as Q
from geoenrich.plans.features import clean_frame
from geoenrich.plans.weather import CELL, DEDUPE_PM25_LOG_SQL, DEDUPE_RAIN_LOG_SQL, pm25_log, rain_log
from geoenrich.sources.storage import new_output_dir, output_path

ON_EARTH = "abs(rounded_lat) <= 90 AND abs(rounded_lon) <= 180"


def report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports per grid cell and date, without cells that lie nowhere on earth."""
    located = cell_ops.located(clean_frame(spark, data_dir)).where(ON_EARTH)
    return located.groupBy(*CELL, "date").agg(F.count(F.lit(1)).alias("reports"))


# --- plan_weather_requests ---------------------------------------------------------------------

PLAN_WEATHER_REQUESTS_SQL = f"""
WITH r AS (SELECT rounded_lat, rounded_lon, date FROM ({Q.CLEAN_CELLS_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL AND {ON_EARTH}),
span AS (SELECT 'pm25' AS metric, 0 AS back UNION ALL SELECT 'rain', {config.LOOKBACK_DAYS}),
bounds AS (SELECT metric, back, rounded_lat, rounded_lon, min(date - back) AS lo, max(date) AS hi FROM r, span GROUP BY ALL),
logged AS (SELECT DISTINCT 'pm25' AS metric, rounded_lat, rounded_lon, date FROM ({DEDUPE_PM25_LOG_SQL})
  UNION SELECT DISTINCT 'rain', rounded_lat, rounded_lon, date FROM ({DEDUPE_RAIN_LOG_SQL})),
days AS (SELECT metric, back, rounded_lat, rounded_lon, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM bounds),
open AS (SELECT *, date - row_number() OVER (PARTITION BY metric, rounded_lat, rounded_lon ORDER BY date)::INT AS run
  FROM days ANTI JOIN logged USING (metric, rounded_lat, rounded_lon, date)),
gaps AS (SELECT metric, back, rounded_lat, rounded_lon, min(date) AS start_date, max(date) AS end_date FROM open
  GROUP BY metric, back, rounded_lat, rounded_lon, run)
SELECT g.metric, g.rounded_lat, g.rounded_lon, start_date, end_date, count(*)::BIGINT AS reports
FROM gaps g JOIN r ON r.rounded_lat = g.rounded_lat AND r.rounded_lon = g.rounded_lon AND r.date >= start_date AND r.date - back <= end_date
GROUP BY ALL
"""


def missing_ranges(needs: DataFrame, logged: DataFrame) -> DataFrame:
    """Unlogged date ranges that hold a needed day: ``metric, rounded_lat, rounded_lon, start_date, end_date, reports``.

    ``needs`` has a row per ``metric``, cell, needed ``day`` and report ``date`` with its ``reports``; ``logged`` has
    ``metric``, cell and ``day``. Ranges are as long as possible between the first and last needed day. They follow
    from the logged days next to each needed one, so days that nobody needs are never listed, and a cell has no more
    rows than days.
    """
    key = ["metric", *CELL]
    days = needs.select(*key, "day", F.struct("date", "reports").alias("need"), F.lit(False).alias("logged")).unionByName(
        logged.select(*key, "day", F.lit(True).alias("logged")), allowMissingColumns=True).groupBy(*key, "day").agg(
        F.max("logged").alias("logged"), F.collect_list("need").alias("needs"))
    cell = Window.partitionBy(*key)
    earlier = cell.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    later = cell.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    logged_day, needed_day = F.when(F.col("logged"), F.col("day")), F.when(F.size("needs") > 0, F.col("day"))
    ranged = days.withColumns({
        "start_date": F.greatest(F.min(needed_day).over(cell), F.date_add(F.max(logged_day).over(earlier), 1)),
        "end_date": F.least(F.max(needed_day).over(cell), F.date_sub(F.min(logged_day).over(later), 1))})
    found = ranged.where(~F.col("logged")).select(*key, "start_date", "end_date", F.inline("needs"))
    # A report that needs several days of a range counts once.
    once = found.groupBy(*key, "start_date", "end_date", "date").agg(F.max("reports").alias("reports"))
    return once.groupBy(*key, "start_date", "end_date").agg(F.sum("reports").alias("reports"))


def plan_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges of PM2.5 and rainfall still to be fetched per report cell, with the reports that wait for them."""
    days = report_days(spark, data_dir)
    lookback = F.explode(F.sequence(*C.lookback_bounds("date")))
    needs = days.select(F.lit("pm25").alias("metric"), *CELL, "date", "reports", F.col("date").alias("day")).unionByName(
        days.select(F.lit("rain").alias("metric"), *CELL, "date", "reports", lookback.alias("day")))
    logged = [series.dedupe_pm25_log(pm25_log(spark, data_dir)).select(F.lit("pm25").alias("metric"), *CELL, F.col("date").alias("day")),
              series.dedupe_rain_log(rain_log(spark, data_dir)).select(F.lit("rain").alias("metric"), *CELL, F.col("date").alias("day"))]
    return missing_ranges(needs, series.union_series(*logged))


# --- fill_pm25_from_nearest_cell ---------------------------------------------------------------

def _steps(degrees: str) -> str:
    return f"round({degrees} * 100)::BIGINT"


FILL_PM25_FROM_NEAREST_CELL_SQL = f"""
WITH v AS (SELECT rounded_lat, rounded_lon, date, avg(pm2_5) AS pm2_5 FROM ({DEDUPE_PM25_LOG_SQL}) WHERE pm2_5 IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT rounded_lat, rounded_lon, date FROM ({Q.CLEAN_CELLS_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL AND {ON_EARTH}),
missing AS (SELECT * FROM t ANTI JOIN v USING (rounded_lat, rounded_lon, date)),
pairs AS (SELECT m.*, v.pm2_5, v.rounded_lat AS source_lat, v.rounded_lon AS source_lon,
    ({_steps('m.rounded_lat')} - {_steps('v.rounded_lat')}) ** 2 + ({_steps('m.rounded_lon')} - {_steps('v.rounded_lon')}) ** 2 AS d
  FROM missing m LEFT JOIN v USING (date))
SELECT rounded_lat, rounded_lon, date, pm2_5, source_lat, source_lon, sqrt(d) AS grid_steps FROM pairs
QUALIFY row_number() OVER (PARTITION BY rounded_lat, rounded_lon, date ORDER BY d, source_lat, source_lon) = 1
"""

TILE_BITS = 3      # a tile is 8 by 8 tiles of the next smaller size
TILE_LEVELS = 5    # the largest tiles are 32,768 cells wide, so a few of them cover the earth


def _tile(level: int, x: str = "x", y: str = "y") -> Column:
    """The tile of a cell, ``level`` sizes up."""
    return F.struct(F.shiftright(x, TILE_BITS * level).alias("x"), F.shiftright(y, TILE_BITS * level).alias("y"))


def _distances(level: int) -> tuple[Column, Column]:
    """Squared distance from a cell to the nearest and to the farthest cell of the tile ``part``; null without one."""
    near, far = F.lit(0), F.lit(0)
    for axis in "xy":
        low = F.shiftleft(F.col(f"part.{axis}"), TILE_BITS * level) - F.col(axis)
        high = low + ((1 << TILE_BITS * level) - 1)
        gap = F.greatest(low, -high, F.lit(0))
        reach = F.greatest(F.abs(low), F.abs(high))
        near, far = near + gap * gap, far + reach * reach
    return F.when(F.col("part").isNotNull(), near), F.when(F.col("part").isNotNull(), far)


def nearest_known(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """For each wanted ``date, x, y`` the nearest cell with a value on that date: ``nearest`` with ``distance, x, y, value``.

    Cells are whole numbers of steps on two axes. The search goes down a pyramid of tiles: of the tiles that hold
    values, only those stay that may hold the nearest one, since no other tile is certain to hold a nearer. A cell
    thus meets a few tiles of each size instead of all known cells, however far away they are. Of equally near cells
    the one with the smallest x, then y, counts. ``nearest.distance`` (squared) is null on dates without values.
    """
    key = ["date", "x", "y"]
    roots = known.groupBy("date").agg(F.collect_set(_tile(TILE_LEVELS)).alias("tiles"))
    at = wanted.select(*key).join(roots, "date", "left").select(*key, F.explode_outer("tiles").alias("tile"))
    for level in range(TILE_LEVELS - 1, -1, -1):
        part = _tile(level) if level else F.struct("x", "y", "value")
        parts = known.groupBy("date", _tile(level + 1).alias("tile")).agg(F.collect_set(part).alias("parts"))
        near, far = _distances(level)
        met = at.join(parts, ["date", "tile"], "left").select(*key, F.explode_outer("parts").alias("part"))
        if not level:
            return met.groupBy(*key).agg(F.min(F.struct(near.alias("distance"), "part.*")).alias("nearest"))
        seen = met.groupBy(*key).agg(F.min(far).alias("reach"), F.collect_list(F.struct(near.alias("near"), "part")).alias("tiles"))
        at = seen.select(*key, F.explode_outer(F.filter("tiles", lambda t: t["near"] <= F.col("reach"))).alias("t")).select(
            *key, F.col("t.part").alias("tile"))
    raise AssertionError("the last level returns")


def fill_pm25_from_nearest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """For report cells and dates without a PM2.5 value, that of the nearest cell which has one on the date."""
    x, y = (F.round(F.col(c) * 100).cast("long").alias(a) for c, a in zip(CELL, "xy"))
    values = series.dedupe_pm25_log(pm25_log(spark, data_dir)).where("pm2_5 IS NOT NULL")
    path = output_path(new_output_dir(spark, "fill_pm25"), "values")
    values.groupBy("date", x, y).agg(F.avg("pm2_5").alias("value")).write.parquet(path)
    known = spark.read.parquet(path)
    wanted = report_days(spark, data_dir).select("date", x, y).join(known, ["date", "x", "y"], "left_anti")
    found = F.col("nearest")
    return nearest_known(wanted, known).select(
        (F.col("x") / 100).alias("rounded_lat"), (F.col("y") / 100).alias("rounded_lon"), "date", found["value"].alias("pm2_5"),
        (found["x"] / 100).alias("source_lat"), (found["y"] / 100).alias("source_lon"), F.sqrt(found["distance"]).alias("grid_steps"))
