"""Enriching clean reports with the holiday week, trailing cell rainfall and same-day cell PM2.5.

Physical plan, for a report table far larger than any side table:

* The holiday flag is a broadcast join against the distinct week buckets of the calendar,
  after checking that their number is below a bound; past it, a shuffle join is used.
* The trailing rainfall mean is not a band join. Each rain reading is spread over the days it
  affects (``explode(sequence(0, days))``) and summed per (cell, day), which turns the band into
  an equi-join on ``(rounded_lat, rounded_lon, date)``. Sums are exact decimals, so the result
  does not depend on the order rows arrive in.
* Rain stats and PM2.5 rows are first joined with each other into one table of cell-days.
* Identical reports are collapsed first, with a map-side partial aggregate and an exchange on
  all nine columns, so repeated copies never pile up in one task. The collapsed reports meet the
  cell-days in a single join on a key of its own. Both sides are shuffled for that join alone,
  which lets adaptive execution split a cell-day that holds a large share of all reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich import config, schemas
from geoenrich.functions import columns as C
from geoenrich.operators.sizing import broadcast_if_small

CELL = ("rounded_lat", "rounded_lon")
# Side tables are joined on integer grid keys; the double cell columns are for output.
GRID_DAY = ("grid_lat", "grid_lon", "date")
# Week buckets of a holiday calendar are broadcast up to this many rows.
MAX_BROADCAST_WEEKS = 200_000


def with_cell(df: DataFrame, lat: str = "lat", lon: str = "long",
              precision: int = config.GRID_PRECISION) -> DataFrame:
    """Add ``rounded_lat, rounded_lon``: the grid cell of a point."""
    return df.withColumns({"rounded_lat": C.snap_to_grid(lat, precision),
                           "rounded_lon": C.snap_to_grid(lon, precision)})


def holiday_week_buckets(holidays: DataFrame, date_col: str = "holiday_date",
                         first_day: str = "sunday") -> DataFrame:
    """Distinct ``week_start`` of every calendar date written ``yyyy-M-d``; other text is ignored."""
    d = C.lenient_date(date_col)
    return (holidays.select(C.week_bucket(d, first_day).alias("week_start"))
            .filter(F.col("week_start").isNotNull()).distinct())


def week_flags(holidays: DataFrame, first_day: str = "sunday") -> DataFrame:
    """Holiday week buckets ready to join: ``week_start, _hit``, hinted for broadcast when small."""
    buckets = holiday_week_buckets(holidays, first_day=first_day).withColumn("_hit", F.lit(True))
    return broadcast_if_small(buckets, MAX_BROADCAST_WEEKS)


def flag_weeks(df: DataFrame, flags: DataFrame, date_col: str = "date", flag: str = "holiday_this_week",
               first_day: str = "sunday") -> DataFrame:
    """Add ``flag`` from prepared :func:`week_flags`. Keeps the row count; never null."""
    out = df.withColumn("_week_start", C.week_bucket(date_col, first_day))
    out = out.join(flags, out["_week_start"] == flags["week_start"], "left")
    return out.withColumn(flag, F.col("_hit").isNotNull()).drop("_week_start", "week_start", "_hit")


def flag_calendar_week(df: DataFrame, holidays: DataFrame, date_col: str = "date",
                       flag: str = "holiday_this_week", first_day: str = "sunday") -> DataFrame:
    """Add ``flag``: whether the row's week holds a calendar date. Keeps the row count; never null."""
    return flag_weeks(df, week_flags(holidays, first_day), date_col, flag, first_day)


def rain_observations(rain_log: DataFrame, precision: int = config.GRID_PRECISION) -> DataFrame:
    """Rain log rows in true axes: ``rounded_lat, rounded_lon, date, precipitation_mm``.

    The log stores the longitude in ``lat`` and the latitude in ``long``; its own rounded columns
    are ignored and the cell is derived again from the coordinates. A series without these columns, as
    the backfill and the consumers write it, holds its true cell in the rounded ones.
    """
    if "long" not in rain_log.columns:
        return rain_log.select("rounded_lat", "rounded_lon", "date", "precipitation_mm")
    return rain_log.select(
        C.snap_to_grid("long", precision).alias("rounded_lat"),
        C.snap_to_grid("lat", precision).alias("rounded_lon"),
        "date", "precipitation_mm")


def with_grid_keys(df: DataFrame) -> DataFrame:
    """Add the integer keys ``grid_lat, grid_lon`` of the ``rounded_lat, rounded_lon`` cell."""
    if "grid_lat" in df.columns:
        return df
    return df.withColumns({"grid_lat": C.grid_key("rounded_lat"), "grid_lon": C.grid_key("rounded_lon")})


def trailing_stats(obs: DataFrame, value: str = "precipitation_mm",
                   days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Per (cell, day): the observations dated in ``[day - days, day]`` as ``obs_rows, obs_total``.

    Each observation is copied to the ``days + 1`` days whose window holds it, then summed per
    (cell, day) with a map-side partial aggregate. ``obs_total`` is an exact decimal sum. The
    cell is given by its integer keys ``grid_lat, grid_lon``.
    """
    keyed = with_grid_keys(obs)
    spread = keyed.select("grid_lat", "grid_lon", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("_k"),
                          "date", C.exact_decimal(value).alias("_v"))
    spread = spread.select("grid_lat", "grid_lon", F.date_add("date", F.col("_k")).alias("date"), "_v")
    return (spread.groupBy(*GRID_DAY)
            .agg(F.count(F.lit(1)).alias("obs_rows"), F.sum("_v").alias("obs_total")))


def join_lookback(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join of rows keyed by (cell, date) with :func:`trailing_stats`; unmatched rows get 0 rows."""
    out = with_grid_keys(df).join(stats, list(GRID_DAY), "left")
    if "grid_lat" not in df.columns:
        out = out.drop("grid_lat", "grid_lon")
    return out.withColumn("obs_rows", F.coalesce("obs_rows", F.lit(0)).cast("bigint"))


def pm25_observations(pm25_log: DataFrame, precision: int = config.GRID_PRECISION) -> DataFrame:
    """PM2.5 log rows keyed by grid cell and date (every row kept, repeats included)."""
    return pm25_log.select(
        C.snap_to_grid("rounded_lat", precision).alias("rounded_lat"),
        C.snap_to_grid("rounded_lon", precision).alias("rounded_lon"),
        "date", "pm2_5")


def collapse_duplicates(df: DataFrame, cols=schemas.CLEAN_COLUMNS) -> DataFrame:
    """One row per distinct value of ``cols`` (nulls equal nulls, arrays compare in order)."""
    return df.select(*cols).distinct()


def cell_days(stats: DataFrame, pm25: DataFrame, how: str = "inner") -> DataFrame:
    """Weather per grid cell and day: ``cell_day, obs_rows, obs_total, pm2_5``.

    ``stats`` are :func:`trailing_stats`; every PM2.5 row gives a row of its own. ``how="left"`` adds
    the days that have rain stats only. Rows without a cell or date match no report and are left out.
    """
    known = " and ".join(f"{c} is not null" for c in GRID_DAY)
    pm25 = with_grid_keys(pm25).select(*GRID_DAY, "pm2_5").where(known)
    joined = pm25.join(stats.where(known), list(GRID_DAY), "left" if how == "inner" else "full")
    return joined.select(F.struct(*GRID_DAY).alias("cell_day"), "obs_rows", "obs_total", "pm2_5")


def side_inputs(holidays: DataFrame, rain_log: DataFrame, pm25_log: DataFrame, days: int = config.LOOKBACK_DAYS,
                how: str = "inner", first_day: str = "sunday") -> tuple[DataFrame, DataFrame]:
    """The prepared side tables of the enrichment: week flags and the weather of each cell-day."""
    stats = trailing_stats(rain_observations(rain_log), days=days)
    return week_flags(holidays, first_day), cell_days(stats, pm25_observations(pm25_log), how)


def enrich_with(clean: DataFrame, flags: DataFrame, weather: DataFrame, how: str = "inner",
                collapse: bool = True, first_day: str = "sunday", with_indicators: bool = False) -> DataFrame:
    """Enrich clean rows with prepared side tables (see :func:`side_inputs`, called with the same ``how``)."""
    reports = clean.select(*schemas.CLEAN_COLUMNS)
    if collapse:
        # Identical reports collapse before anything else: the map-side partial aggregate absorbs
        # repeated copies, and the exchange hashes all nine columns, so no copy-heavy key lands
        # in one task.
        reports = collapse_duplicates(reports)
    reports = with_grid_keys(flag_weeks(with_cell(reports), flags, first_day=first_day))
    out = reports.withColumn("cell_day", F.struct(*GRID_DAY)).join(weather, "cell_day", how)
    out = out.withColumns({
        "avg_precipitation_7days": F.coalesce(C.rounded_mean(F.col("obs_total"), F.col("obs_rows")), F.lit(0.0)),
        "rain_rows": F.coalesce("obs_rows", F.lit(0).cast("bigint")),
        "pm25_missing": F.col("pm2_5").isNull(),
        "pm2_5": F.coalesce(C.half_up("pm2_5"), F.lit(0.0)),
    })
    return out.select(*schemas.FEATURE_COLUMNS, *(["rain_rows", "pm25_missing"] if with_indicators else []))


def enrich(clean: DataFrame, holidays: DataFrame, rain_log: DataFrame, pm25_log: DataFrame,
           days: int = config.LOOKBACK_DAYS, how: str = "inner", collapse: bool = True,
           first_day: str = "sunday", with_indicators: bool = False) -> DataFrame:
    """Feature rows: clean columns, ``holiday_this_week``, ``avg_precipitation_7days``, ``pm2_5``.

    ``how="left"`` keeps reports without a same-day PM2.5 row (their ``pm2_5`` becomes 0).
    ``with_indicators`` adds ``rain_rows`` and ``pm25_missing`` (whether the PM2.5 value was null),
    which tell filled zeros from measurements.
    """
    flags, weather = side_inputs(holidays, rain_log, pm25_log, days, how, first_day)
    return enrich_with(clean, flags, weather, how, collapse, first_day, with_indicators)


def swap_axes(df: DataFrame, a: str = "lat", b: str = "long") -> DataFrame:
    """Exchange two columns: reads and writes the rain log's layout (longitude in ``lat``)."""
    return df.withColumns({a: F.col(b), b: F.col(a)})


def trailing_mean(df: DataFrame, obs: DataFrame, value: str = "precipitation_mm",
                  days: int = config.LOOKBACK_DAYS, out: str = "avg_precipitation_7days",
                  scale: int | None = config.FEATURE_SCALE) -> DataFrame:
    """Add the mean of ``obs`` rows of the same cell dated in ``[date - days, date]``.

    ``df`` and ``obs`` carry ``rounded_lat, rounded_lon, date``. Rows without observations get
    null; missing days are not counted as zero. ``scale`` rounds half-up (``None`` keeps the
    exact mean).
    """
    joined = join_lookback(df, trailing_stats(obs, value, days))
    if scale is None:
        mean = F.when(F.col("obs_rows") > 0,
                      (F.col("obs_total") / F.col("obs_rows").cast("decimal(20,0)")).cast("double"))
    else:
        mean = C.rounded_mean(F.col("obs_total"), F.col("obs_rows"), scale)
    return joined.withColumn(out, mean).drop("obs_rows", "obs_total")


def join_same_day(df: DataFrame, obs: DataFrame, value: str = "pm2_5", how: str = "inner") -> DataFrame:
    """Join rows with observations of the same cell and date, keeping ``df``'s columns and ``value``.

    Every matching observation gives one output row; ``how="left"`` keeps unmatched rows.
    """
    right = with_grid_keys(obs).select(*GRID_DAY, value)
    out = with_grid_keys(df).join(right, list(GRID_DAY), how)
    return out if "grid_lat" in df.columns else out.drop("grid_lat", "grid_lon")


def fill_missing(df: DataFrame, defaults: dict[str, float]) -> DataFrame:
    """Replace null (and NaN) values of the named columns by their defaults."""
    return df.fillna(defaults)


def round_measures(df: DataFrame, cols, scale: int = config.FEATURE_SCALE) -> DataFrame:
    """Half-up rounding of measure columns (on each value's shortest decimal form)."""
    return df.withColumns({c: C.half_up(c, scale) for c in cols})
