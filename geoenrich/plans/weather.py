"""Jobs over the weather logs, the API responses and the cell topic. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import config
from geoenrich.functions import columns as C
from geoenrich.operators import cells as cell_ops
from geoenrich.operators import enrich, messages, series
from geoenrich.plans import sql_fragments as Q
from geoenrich.plans.features import clean_frame
from geoenrich.sources import keyed_view
from geoenrich.sources.storage import new_output_dir, output_path
from geoenrich.sources.tables import read_table

CELL = ["rounded_lat", "rounded_lon"]


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rain_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rain_daily")


def pm25_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pm25_daily")


# --- dedupe_rain_log / dedupe_pm25_log ---------------------------------------------------------

DEDUPE_RAIN_LOG_SQL = f"SELECT DISTINCT * FROM ({Q.RAIN_TRUE_AXES_SQL})"
DEDUPE_PM25_LOG_SQL = f"SELECT DISTINCT rounded_lat, rounded_lon, date, pm2_5 FROM ({Q.PM25_CELLS_SQL})"


def dedupe_rain_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall log in true axes with replayed rows removed."""
    return series.dedupe_rain_log(rain_log(spark, data_dir))


def dedupe_pm25_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 log with replayed rows removed."""
    return series.dedupe_pm25_log(pm25_log(spark, data_dir)).select(*CELL, "date", "pm2_5")


# --- pm25_city_daily ---------------------------------------------------------------------------

PM25_CITY_DAILY_SQL = f"""
SELECT date, count(DISTINCT (rounded_lat, rounded_lon))::BIGINT AS cells, avg(pm2_5) AS mean_pm2_5,
  max(pm2_5) AS max_pm2_5
FROM ({DEDUPE_PM25_LOG_SQL}) WHERE pm2_5 IS NOT NULL GROUP BY date
"""


def pm25_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide daily PM2.5 over all logged cells: cells with a value, mean and max.

    Values are first reduced per (date, cell), so the per-date step only adds partial sums.
    """
    logged = series.dedupe_pm25_log(pm25_log(spark, data_dir)).filter(F.col("pm2_5").isNotNull())
    per_cell = logged.groupBy("date", *CELL).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pm2_5").alias("s"), F.max("pm2_5").alias("m"))
    return per_cell.groupBy("date").agg(
        F.count(F.lit(1)).alias("cells"), (F.sum("s") / F.sum("n")).alias("mean_pm2_5"),
        F.max("m").alias("max_pm2_5"))


# --- pm25_monthly_cell_stats -------------------------------------------------------------------

PM25_MONTHLY_CELL_STATS_SQL = f"""
SELECT rounded_lat, rounded_lon, date_trunc('month', date)::DATE AS month,
  count(DISTINCT date)::BIGINT AS days, avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5
FROM ({DEDUPE_PM25_LOG_SQL}) WHERE pm2_5 IS NOT NULL GROUP BY ALL
"""


def pm25_monthly_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PM2.5 statistics per grid cell."""
    logged = series.dedupe_pm25_log(pm25_log(spark, data_dir)).filter(F.col("pm2_5").isNotNull())
    per_day = logged.groupBy(*CELL, "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pm2_5").alias("s"), F.max("pm2_5").alias("m"))
    return per_day.groupBy(*CELL, C.month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), (F.sum("s") / F.sum("n")).alias("mean_pm2_5"),
        F.max("m").alias("max_pm2_5"))


# --- rain_monthly_totals -----------------------------------------------------------------------

RAIN_MONTHLY_TOTALS_SQL = f"""
SELECT rounded_lat, rounded_lon, date_trunc('month', date)::DATE AS month,
  count(DISTINCT date)::BIGINT AS days, sum(precipitation_mm) AS total_mm,
  count(DISTINCT date) FILTER (WHERE precipitation_mm > 0)::BIGINT AS wet_days
FROM ({DEDUPE_RAIN_LOG_SQL}) GROUP BY ALL
"""


def rain_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rainfall totals and wet days per grid cell."""
    logged = series.dedupe_rain_log(rain_log(spark, data_dir))
    per_day = logged.groupBy(*CELL, "date").agg(
        F.sum("precipitation_mm").alias("s"), F.max("precipitation_mm").alias("m"))
    return per_day.groupBy(*CELL, C.month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("s").alias("total_mm"),
        F.count_if(F.col("m") > 0).alias("wet_days"))


# --- weather_coverage --------------------------------------------------------------------------

WEATHER_COVERAGE_SQL = f"""
WITH cells AS (SELECT rounded_lat, rounded_lon, count(*)::BIGINT AS reports
               FROM ({Q.CLEAN_CELLS_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY ALL),
r AS (SELECT rounded_lat, rounded_lon, count(DISTINCT date) AS n FROM ({DEDUPE_RAIN_LOG_SQL}) GROUP BY ALL),
p AS (SELECT rounded_lat, rounded_lon, count(DISTINCT date) AS n FROM ({DEDUPE_PM25_LOG_SQL})
      WHERE pm2_5 IS NOT NULL GROUP BY ALL)
SELECT c.rounded_lat, c.rounded_lon, c.reports, coalesce(r.n, 0)::BIGINT AS rain_days,
  coalesce(p.n, 0)::BIGINT AS pm25_days
FROM cells c
LEFT JOIN r ON r.rounded_lat = c.rounded_lat AND r.rounded_lon = c.rounded_lon
LEFT JOIN p ON p.rounded_lat = c.rounded_lat AND p.rounded_lon = c.rounded_lon
"""


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report cell, the number of days of rainfall and of PM2.5 history.

    Reports, distinct rain days and distinct PM2.5 days are tagged and unioned, then counted in a
    single aggregate per cell: no join, and the report rows are reduced map-side.
    """
    null_date = F.lit(None).cast("date")
    reports_part = cell_ops.located(clean_frame(spark, data_dir)).select(
        *CELL, F.lit(1).alias("r"), null_date.alias("rain_date"), null_date.alias("pm_date"))
    rain_part = (series.dedupe_rain_log(rain_log(spark, data_dir)).select(*CELL, "date").distinct()
                 .select(*CELL, F.lit(0).alias("r"), F.col("date").alias("rain_date"), null_date.alias("pm_date")))
    pm_part = (series.dedupe_pm25_log(pm25_log(spark, data_dir)).filter(F.col("pm2_5").isNotNull())
               .select(*CELL, "date").distinct()
               .select(*CELL, F.lit(0).alias("r"), null_date.alias("rain_date"), F.col("date").alias("pm_date")))
    counted = reports_part.unionByName(rain_part).unionByName(pm_part).groupBy(*CELL).agg(
        F.sum("r").cast("bigint").alias("reports"), F.count("rain_date").alias("rain_days"),
        F.count("pm_date").alias("pm25_days"))
    return counted.filter(F.col("reports") > 0)


# --- cell_daily_weather ------------------------------------------------------------------------

CELL_DAILY_WEATHER_SQL = f"""
WITH r AS (SELECT rounded_lat, rounded_lon, date, avg(precipitation_mm) AS precipitation_mm
           FROM ({DEDUPE_RAIN_LOG_SQL}) GROUP BY ALL),
p AS (SELECT rounded_lat, rounded_lon, date, avg(pm2_5) AS pm2_5 FROM ({DEDUPE_PM25_LOG_SQL}) GROUP BY ALL)
SELECT coalesce(r.rounded_lat, p.rounded_lat) AS rounded_lat, coalesce(r.rounded_lon, p.rounded_lon) AS rounded_lon,
  coalesce(r.date, p.date) AS date, r.precipitation_mm, p.pm2_5
FROM r FULL OUTER JOIN p
  ON r.rounded_lat = p.rounded_lat AND r.rounded_lon = p.rounded_lon AND r.date = p.date
"""


def cell_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel per cell with the rainfall and the PM2.5 of each logged day side by side.

    The distinct values of both logs are tagged and unioned, then averaged per (cell, day) in one
    aggregate: a key seen in either log gets a row, with null for a log that lacks it.
    """
    keys = [*CELL, "date"]
    rain = series.dedupe_rain_log(rain_log(spark, data_dir)).select(
        *keys, F.col("precipitation_mm").alias("rain"), F.lit(None).cast("double").alias("pm"))
    pm = series.dedupe_pm25_log(pm25_log(spark, data_dir)).select(
        *keys, F.lit(None).cast("double").alias("rain"), F.col("pm2_5").alias("pm"))
    return rain.unionByName(pm).groupBy(*keys).agg(
        F.avg("rain").alias("precipitation_mm"), F.avg("pm").alias("pm2_5"))


# --- log_value_conflicts -----------------------------------------------------------------------

LOG_VALUE_CONFLICTS_SQL = f"""
WITH v AS (
  SELECT 'rain' AS metric, rounded_lat, rounded_lon, date, precipitation_mm AS value FROM ({DEDUPE_RAIN_LOG_SQL})
  UNION ALL
  SELECT 'pm25', rounded_lat, rounded_lon, date, pm2_5 FROM ({DEDUPE_PM25_LOG_SQL})
)
SELECT metric, rounded_lat, rounded_lon, date, count(*)::BIGINT AS distinct_values,
  min(value) AS min_value, max(value) AS max_value
FROM v GROUP BY ALL HAVING count(*) >= 2
"""


def log_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-days whose daily logs hold two or more differing values (a null PM2.5 counts as one)."""
    rain = (series.dedupe_rain_log(rain_log(spark, data_dir))
            .select(F.lit("rain").alias("metric"), *CELL, "date", F.col("precipitation_mm").alias("value")))
    pm = (series.dedupe_pm25_log(pm25_log(spark, data_dir))
          .select(F.lit("pm25").alias("metric"), *CELL, "date", F.col("pm2_5").alias("value")))
    both = rain.unionByName(pm)
    return (both.groupBy("metric", *CELL, "date")
            .agg(F.count(F.lit(1)).alias("distinct_values"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .filter(F.col("distinct_values") >= 2))


# --- report_rain_lookback ----------------------------------------------------------------------

REPORT_RAIN_LOOKBACK_SQL = f"""
WITH k AS (SELECT DISTINCT rounded_lat, rounded_lon, date FROM ({Q.CLEAN_CELLS_SQL})
           WHERE lat IS NOT NULL AND long IS NOT NULL)
SELECT k.rounded_lat, k.rounded_lon, k.date, count(r.precipitation_mm)::BIGINT AS rain_rows,
  avg(r.precipitation_mm) AS avg_precipitation
FROM k LEFT JOIN ({Q.RAIN_TRUE_AXES_SQL}) r
  ON r.rounded_lat = k.rounded_lat AND r.rounded_lon = k.rounded_lon AND r.date BETWEEN k.date - 7 AND k.date
GROUP BY ALL
"""


def _lookback(keys: DataFrame, rain: DataFrame, days: int = config.LOOKBACK_DAYS) -> DataFrame:
    stats = enrich.trailing_stats(enrich.rain_observations(rain), days=days)
    out = enrich.join_lookback(keys, stats).drop("grid_lat", "grid_lon")
    mean = F.when(F.col("obs_rows") > 0, (F.col("obs_total") / F.col("obs_rows").cast("decimal(20,0)")).cast("double"))
    return out.select(*CELL, "date", F.col("obs_rows").alias("rain_rows"), mean.alias("avg_precipitation"))


def report_rain_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 8-day rainfall mean for every cell and date that has clean reports.

    The distinct (cell, day) keys are formed on the integer grid keys (the cell's coordinates are
    a function of them), so the lookback join reuses that partitioning.
    """
    located = enrich.with_grid_keys(cell_ops.located(clean_frame(spark, data_dir)))
    keys = located.groupBy("grid_lat", "grid_lon", "date").agg(
        F.min("rounded_lat").alias("rounded_lat"), F.min("rounded_lon").alias("rounded_lon"))
    return _lookback(keys, rain_log(spark, data_dir))


# --- cell_rain_lookback_panel ------------------------------------------------------------------

CELL_RAIN_LOOKBACK_PANEL_SQL = f"""
WITH c AS (SELECT DISTINCT rounded_lat, rounded_lon FROM ({DEDUPE_RAIN_LOG_SQL})),
k AS (SELECT c.rounded_lat, c.rounded_lon, d::DATE AS date
      FROM c, generate_series(DATE '{config.SERIES_START}', DATE '{config.SERIES_END}', INTERVAL 1 DAY) g(d))
SELECT k.rounded_lat, k.rounded_lon, k.date, count(r.precipitation_mm)::BIGINT AS rain_rows,
  avg(r.precipitation_mm) AS avg_precipitation
FROM k LEFT JOIN ({Q.RAIN_TRUE_AXES_SQL}) r
  ON r.rounded_lat = k.rounded_lat AND r.rounded_lon = k.rounded_lon AND r.date BETWEEN k.date - 7 AND k.date
GROUP BY ALL
"""


def cell_rain_lookback_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 8-day rainfall mean of every logged cell on every day of the series range.

    The day axis is generated per cell (a bounded ``sequence``), not by a cross join.
    """
    rain = rain_log(spark, data_dir)
    days = F.sequence(F.lit(config.SERIES_START), F.lit(config.SERIES_END))
    keys = (series.dedupe_rain_log(rain).select(*CELL).distinct()
            .select(*CELL, F.explode(days).alias("date")))
    return _lookback(keys, rain)


# --- cell messages -----------------------------------------------------------------------------

DECODE_CELL_MESSAGES_SQL = Q.DECODE_CELL_MESSAGES_SQL


def decode_cell_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded into a cell, or a rejection reason."""
    return messages.decode_messages(read_table(spark, data_dir, "cell_messages"))


REPEATED_CELL_MESSAGES_SQL = f"""
SELECT {Q.cell('lat')} AS rounded_lat, {Q.cell('lon')} AS rounded_lon, count(*)::BIGINT AS messages,
  min("offset") AS first_offset, max("offset") AS last_offset
FROM ({DECODE_CELL_MESSAGES_SQL}) WHERE reason IS NULL GROUP BY ALL HAVING count(*) >= 2
"""


def repeated_cell_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells published more than once, which make the consumers fetch and append again."""
    decoded = messages.message_cells(messages.decode_messages(read_table(spark, data_dir, "cell_messages")))
    return (decoded.groupBy(*CELL)
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .filter(F.col("messages") >= 2))


# --- responses ---------------------------------------------------------------------------------



PAYLOAD_REJECTS_SQL = f"""
SELECT 'aq' AS source, response_id, reason FROM ({Q.AQ_CHECK_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'rain', response_id, reason FROM ({Q.RAIN_CHECK_SQL}) WHERE reason IS NOT NULL
"""


def aq_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.check_aq_responses(read_table(spark, data_dir, "aq_responses"))


def rain_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.check_rain_responses(read_table(spark, data_dir, "rain_responses"))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable weather response with the first check it fails."""
    aq = aq_checked(spark, data_dir).filter(F.col("reason").isNotNull()).select(
        F.lit("aq").alias("source"), "response_id", "reason")
    rain = rain_checked(spark, data_dir).filter(F.col("reason").isNotNull()).select(
        F.lit("rain").alias("source"), "response_id", "reason")
    return aq.unionByName(rain)



HOURLY_PM25_READINGS_SQL = f"""
SELECT response_id, strptime(t, '%Y-%m-%dT%H:%M') AS ts, v AS pm2_5 FROM ({Q.AQ_READINGS_SQL})
"""


def hourly_pm25_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid hourly PM2.5 response unpacked into one row per reading (nulls kept)."""
    valid = aq_checked(spark, data_dir).filter(F.col("reason").isNull())
    hourly = series.explode_hourly(valid, ["response_id"])
    return hourly.select("response_id", F.col("time").try_cast("timestamp_ntz").alias("ts"), "pm2_5")




DAILY_RAIN_READINGS_SQL = f"SELECT response_id, date, precipitation_mm FROM ({Q.RAIN_KEPT_SQL})"


def daily_rain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid daily rainfall response unpacked into one row per kept reading."""
    valid = rain_checked(spark, data_dir).filter(F.col("reason").isNull())
    return series.kept_readings(series.explode_daily_map(valid, ["response_id"]), ["response_id"])


# --- backfill_pm25 / backfill_rainfall ---------------------------------------------------------


BACKFILL_PM25_SQL = f"""
SELECT rounded_lat, rounded_lon, strptime(substr(t, 1, 10), '%Y-%m-%d')::DATE AS date, avg(v) AS pm2_5
FROM ({Q.AQ_READINGS_SQL}) WHERE response_id IN (SELECT response_id FROM ({Q.AQ_LATEST_SQL}))
GROUP BY ALL
"""


def latest_hourly(checked: DataFrame) -> DataFrame:
    """Hourly readings of each cell's latest valid response: ``rounded_lat, rounded_lon, time, pm2_5``."""
    valid = series.with_response_cell(checked.filter(F.col("reason").isNull()))
    latest = series.latest_per_key(valid, CELL, ["times", "values"])
    return series.explode_hourly(latest, CELL)


def latest_hourly_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly readings of each cell's latest valid response: ``rounded_lat, rounded_lon, time, pm2_5``."""
    return latest_hourly(aq_checked(spark, data_dir))


def backfill_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PM2.5 responses reduced to daily local means per cell and written as one series table.

    Invalid responses are set aside with their reason beside the series table.
    """
    out = new_output_dir(spark, "backfill_pm25")
    # Parsed once, kept for both outputs (blocks lost with an executor are parsed again).
    checked = aq_checked(spark, data_dir).drop("body").persist()
    try:
        (checked.filter(F.col("reason").isNotNull()).select("response_id", "msg_offset", "status", "reason")
         .write.parquet(output_path(out, "rejects")))
        daily = series.daily_means(latest_hourly(checked), CELL)
        return _write_and_read(spark, daily.select(*CELL, "date", "pm2_5"), output_path(out, "pm25_daily"))
    finally:
        checked.unpersist()



BACKFILL_RAINFALL_SQL = f"""
SELECT rounded_lat, rounded_lon, date, precipitation_mm FROM ({Q.RAIN_KEPT_SQL})
WHERE response_id IN (SELECT response_id FROM ({Q.RAIN_LATEST_SQL}))
"""


def backfill_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rainfall responses per cell unpacked into one series table, sentinels removed.

    Invalid responses, and readings that are null, sentinels or badly dated, are set aside with
    a reason beside the series table.
    """
    out = new_output_dir(spark, "backfill_rainfall")
    # Parsed once, kept for all three outputs (blocks lost with an executor are parsed again).
    checked = series.with_response_cell(rain_checked(spark, data_dir)).drop("body").persist()
    try:
        (checked.filter(F.col("reason").isNotNull()).select("response_id", "msg_offset", "status", "reason")
         .write.parquet(output_path(out, "rejects")))
        latest = series.latest_per_key(checked.filter(F.col("reason").isNull()), CELL, ["readings"])
        entries = series.explode_daily_map(latest, [*CELL, "response_id"])
        (entries.withColumn("reason", series.reading_reason()).filter(F.col("reason").isNotNull())
         .write.parquet(output_path(out, "reading_rejects")))
        kept = series.kept_readings(entries, CELL)
        return _write_and_read(spark, kept, output_path(out, "rain_daily"))
    finally:
        checked.unpersist()


# --- pm25_hour_of_day_profile ------------------------------------------------------------------

PM25_HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT rounded_lat, rounded_lon, substr(t, 12, 2)::INT AS hour, count(v)::BIGINT AS readings, avg(v) AS mean_pm2_5
FROM ({Q.AQ_READINGS_SQL}) WHERE response_id IN (SELECT response_id FROM ({Q.AQ_LATEST_SQL})) AND v IS NOT NULL
GROUP BY ALL
"""


def pm25_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 by local hour of day per cell, from each cell's latest hourly response."""
    hourly = latest_hourly_per_cell(spark, data_dir).filter(F.col("pm2_5").isNotNull())
    hour = F.substring("time", 12, 2).try_cast("int")
    return (hourly.groupBy(*CELL, hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("pm2_5").alias("mean_pm2_5")))


# --- latest_cache_values -----------------------------------------------------------------------

LATEST_CACHE_VALUES_SQL = Q.CACHE_VALUES_SQL


def latest_cache_values(spark: SparkSession, data_dir: str, view: str | None = None) -> DataFrame:
    """Keyed latest-value view of every cached daily measure; the latest fetch wins.

    The cache writes of all valid responses are upserted into the view at ``view``, by default a new one. Given the
    same path again, a run changes only the parts of the view that newer responses touch.
    """
    view = view or output_path(new_output_dir(spark, "latest_cache_values"), "cache_view")
    keyed_view.upsert(series.cache_updates(aq_checked(spark, data_dir), rain_checked(spark, data_dir)), view)
    return keyed_view.read(spark, view).select("key", "value")


# --- cell_rain_pm25_correlation ----------------------------------------------------------------

CELL_RAIN_PM25_CORRELATION_SQL = f"""
SELECT rounded_lat, rounded_lon, count(*)::BIGINT AS days,
  CASE WHEN count(*) >= 3 AND var_pop(precipitation_mm) > 0 AND var_pop(pm2_5) > 0
       THEN corr(precipitation_mm, pm2_5) END AS correlation
FROM ({CELL_DAILY_WEATHER_SQL}) WHERE precipitation_mm IS NOT NULL AND pm2_5 IS NOT NULL
GROUP BY ALL
"""


def cell_rain_pm25_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell, the correlation of daily rainfall and daily PM2.5 over days both logs cover.

    ``days`` counts those days; the correlation is null with fewer than three days or when either
    series is constant.
    """
    both = cell_daily_weather(spark, data_dir).filter(
        F.col("precipitation_mm").isNotNull() & F.col("pm2_5").isNotNull())
    agg = both.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("days"), F.corr("precipitation_mm", "pm2_5").alias("r"),
        F.var_pop("precipitation_mm").alias("vr"), F.var_pop("pm2_5").alias("vp"))
    ok = (F.col("days") >= 3) & (F.col("vr") > 0) & (F.col("vp") > 0)
    return agg.select(*CELL, "days", F.when(ok, F.col("r")).alias("correlation"))


# --- cell_pm25_exceedance_days -----------------------------------------------------------------

PM25_DAILY_LIMIT = 37.5  # µg/m³, a common limit for the 24-hour mean

CELL_PM25_EXCEEDANCE_DAYS_SQL = f"""
SELECT rounded_lat, rounded_lon, date_trunc('month', date)::DATE AS month, count(DISTINCT date)::BIGINT AS days,
  (count(DISTINCT date) FILTER (pm2_5 > {PM25_DAILY_LIMIT}))::BIGINT AS exceedance_days
FROM ({DEDUPE_PM25_LOG_SQL}) WHERE pm2_5 IS NOT NULL AND NOT isnan(pm2_5) GROUP BY ALL
"""


def cell_pm25_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell and month, the days with a PM2.5 value and those with one above the daily limit.

    Only the largest value of a day matters, so replayed and differing log rows need no separate step.
    """
    logged = pm25_log(spark, data_dir).filter(F.col("pm2_5").isNotNull() & ~F.isnan("pm2_5"))
    per_day = logged.groupBy(*CELL, "date").agg(F.max("pm2_5").alias("highest"))
    return per_day.groupBy(*CELL, F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("highest") > PM25_DAILY_LIMIT).alias("exceedance_days"))


# --- report_weather_lag_profile ----------------------------------------------------------------

HEAVY_RAIN_MM = 20.0
LAG_DAYS = 7

REPORT_WEATHER_LAG_PROFILE_SQL = f"""
WITH heavy AS (SELECT DISTINCT rounded_lat, rounded_lon, date FROM ({Q.RAIN_TRUE_AXES_SQL})
    WHERE precipitation_mm >= {HEAVY_RAIN_MM} AND NOT isnan(precipitation_mm)
      AND rounded_lat IS NOT NULL AND rounded_lon IS NOT NULL AND date IS NOT NULL),
  days AS (SELECT c.*, unnest(generate_series(DATE '{config.SERIES_START}', DATE '{config.SERIES_END}', INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT rounded_lat, rounded_lon FROM heavy) c),
  lags AS (SELECT unnest(range({LAG_DAYS + 1}))::INT AS lag_days),
  labels AS (SELECT unnest({Q.LABELS_LIST}) AS label),
  after AS (SELECT d.*, lag_days FROM days d JOIN (SELECT h.rounded_lat, h.rounded_lon, h.date + lag_days AS date, lag_days
    FROM heavy h, lags) USING (rounded_lat, rounded_lon, date)),
  other AS (SELECT * FROM days ANTI JOIN after USING (rounded_lat, rounded_lon, date)),
  reports AS (SELECT rounded_lat, rounded_lon, date, unnest(list_distinct(type_array)) AS label FROM ({Q.CLEAN_CELLS_SQL})),
  a AS (SELECT lag_days, label, count(*) AS n FROM after JOIN reports USING (rounded_lat, rounded_lon, date) GROUP BY ALL),
  o AS (SELECT label, count(*) AS n FROM other JOIN reports USING (rounded_lat, rounded_lon, date) GROUP BY ALL),
  n_after AS (SELECT lag_days, count(*) AS n FROM after GROUP BY ALL),
  n_other AS (SELECT count(*) AS n FROM other)
SELECT label, lag_days, coalesce(n_after.n, 0)::BIGINT AS after_days,
  CASE WHEN n_after.n > 0 THEN coalesce(a.n, 0)::DOUBLE / n_after.n END AS mean_after,
  n_other.n::BIGINT AS other_days, CASE WHEN n_other.n > 0 THEN coalesce(o.n, 0)::DOUBLE / n_other.n END AS mean_other
FROM labels CROSS JOIN lags CROSS JOIN n_other LEFT JOIN n_after USING (lag_days)
LEFT JOIN a USING (label, lag_days) LEFT JOIN o USING (label)
"""


def report_weather_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, mean daily reports of a cell 0 to 7 days after heavy rain and on its other days.

    Counts cover every day of the weather series in every cell that had heavy rain, days without
    reports included. Those days are only counted, never listed: a cell's other days are the length
    of the series less its days after rain.
    """
    cell, other = ["grid_lat", "grid_lon"], -1  # lag of the days that follow no heavy rain
    in_series = F.col("date").between(F.lit(config.SERIES_START), F.lit(config.SERIES_END))
    series_days = (config.SERIES_END - config.SERIES_START).days + 1
    heavy = enrich.with_grid_keys(enrich.rain_observations(rain_log(spark, data_dir))).where(
        (F.col("precipitation_mm") >= HEAVY_RAIN_MM) & ~F.isnan("precipitation_mm")
        & F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull() & F.col("date").isNotNull())
    heavy = heavy.select(*enrich.GRID_DAY).distinct()
    cells = heavy.select(*cell).distinct()
    after = heavy.select(*cell, "date", F.explode(F.sequence(F.lit(0), F.lit(LAG_DAYS))).alias("lag_days")).select(
        *cell, F.date_add("date", F.col("lag_days")).alias("date"), "lag_days").where(in_series)
    wet = after.groupBy(*enrich.GRID_DAY).agg(F.collect_list("lag_days").alias("lags"))
    days = (after.select("lag_days", F.lit(1).alias("n"))
            .unionAll(cells.select(F.lit(other), F.lit(series_days))).unionAll(wet.select(F.lit(other), F.lit(-1)))
            .groupBy("lag_days").agg(F.sum("n").alias("days")))

    reports = enrich.with_grid_keys(cell_ops.located(clean_frame(spark, data_dir)).where(in_series))
    counts = reports.select(*enrich.GRID_DAY, F.explode(F.array_distinct("type_array")).alias("label")).groupBy(
        *enrich.GRID_DAY, "label").agg(F.count(F.lit(1)).alias("n"))
    sums = (counts.join(cells, cell, "left_semi").join(wet, list(enrich.GRID_DAY), "left")
            .select("label", "n", F.explode(F.coalesce("lags", F.array(F.lit(other)))).alias("lag_days"))
            .groupBy("label", "lag_days").agg(F.sum("n").alias("reports")))

    labels = F.explode(F.array(*[F.lit(x) for x in config.ALLOWED_LABELS]))
    means = (spark.range(other, LAG_DAYS + 1).select(F.col("id").cast("int").alias("lag_days"), labels.alias("label"))
             .join(days, "lag_days", "left").join(sums, ["label", "lag_days"], "left")
             .select("label", "lag_days", F.coalesce("days", F.lit(0)).alias("days"),
                     F.when(F.col("days") > 0, F.coalesce("reports", F.lit(0)) / F.col("days")).alias("mean")))
    rest = means.where(F.col("lag_days") == other).select(
        "label", F.col("days").alias("other_days"), F.col("mean").alias("mean_other"))
    return means.where(F.col("lag_days") != other).join(rest, "label").select(
        "label", "lag_days", F.col("days").alias("after_days"), F.col("mean").alias("mean_after"), "other_days", "mean_other")
