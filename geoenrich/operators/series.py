"""Weather series: checking API responses, unpacking them into readings, daily logs.

Responses are large JSON documents (hourly series are about 500 kB). Each is parsed once, and the
readings come from the parsed value. A response is only moved across the cluster after
it has been reduced: the latest response per key is chosen with a ``max_by`` aggregate, whose
map-side partial step keeps a single candidate per key and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich import config
from geoenrich.functions import columns as C
from geoenrich.operators.enrich import pm25_observations, rain_observations

CELL = ("rounded_lat", "rounded_lon")


def _parsed_once(value: Column) -> Column:
    """Keep a parsed body in a step of its own; otherwise every use of it would parse the body again."""
    return F.explode(F.array(value))


def check_aq_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (null when usable) and the parsed ``times`` and ``values`` of hourly PM2.5 responses.

    Checks, first failure wins: ``status`` (not 200), ``invalid_json`` (no JSON object),
    ``no_series`` (time or pm2_5 list missing or empty), ``unequal_lengths``. A reading that is not a
    number becomes null on its own; the others stay. A null status counts as a failed request.
    """
    parsed = responses.withColumn("_b", _parsed_once(C.json_object(F.col("body"))))
    out = parsed.withColumn("_p", _parsed_once(F.struct(
        F.col("_b").isNotNull().alias("ok"), F.try_variant_get("_b", "$.hourly.time", "array<string>").alias("times"),
        C.json_numbers(F.try_variant_get("_b", f"$.hourly.{config.PM25_METRIC}", "variant")).alias("values"))))
    times, values = F.col("_p.times"), F.col("_p.values")
    reason = (F.when(~F.col("status").eqNullSafe(200), "status")
              .when(~F.col("_p.ok"), "invalid_json")
              .when(times.isNull() | values.isNull() | (F.size(times) == 0) | (F.size(values) == 0), "no_series")
              .when(F.size(times) != F.size(values), "unequal_lengths"))
    return (out.withColumns({"reason": reason, "times": times, "values": values})
            .drop("_b", "_p"))


def check_rain_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (null when usable) and the parsed ``readings`` map of daily rainfall responses.

    Checks: ``status``, ``invalid_json``, ``no_series`` (the parameter map missing, not an object
    or empty). A reading that is not a number becomes null on its own.
    """
    parsed = responses.withColumn("_b", _parsed_once(C.json_object(F.col("body"))))
    readings = F.try_variant_get("_b", f"$.properties.parameter.{config.RAIN_PARAMETER}", "map<string,variant>")
    out = parsed.withColumn("_p", _parsed_once(F.struct(
        F.col("_b").isNotNull().alias("ok"), F.transform_values(readings, lambda _, v: C.json_number(v)).alias("readings"))))
    readings = F.col("_p.readings")
    reason = (F.when(~F.col("status").eqNullSafe(200), "status")
              .when(~F.col("_p.ok"), "invalid_json")
              .when(readings.isNull() | (F.size(readings) == 0), "no_series"))
    return out.withColumns({"reason": reason, "readings": readings}).drop("_b", "_p")


def with_response_cell(df: DataFrame, precision: int = config.GRID_PRECISION) -> DataFrame:
    return df.withColumns({"rounded_lat": C.snap_to_grid("lat", precision),
                           "rounded_lon": C.snap_to_grid("lon", precision)})


def latest_per_key(valid: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """For each key, the payload columns of the response with the greatest ``(fetched_at, response_id)``."""
    order = F.struct("fetched_at", "response_id")
    row = F.struct("fetched_at", "response_id", *payload)
    picked = valid.groupBy(*keys).agg(F.max_by(row, order).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in ("fetched_at", "response_id", *payload)])


def explode_hourly(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per list position: ``*keep, time, pm2_5`` (readings paired by position, nulls kept)."""
    return df.select(*keep, F.inline(F.arrays_zip(F.col("times").alias("time"), F.col("values").alias("pm2_5"))))


def daily_means(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of each local day's non-null readings per key: ``*keys, date, pm2_5`` (null if all null).

    The date is the first 10 characters of the local time text; no zone conversion. Readings are added as the
    decimals they are written as, so that a mean of 3.335 is that, not a little less.
    """
    with_date = hourly.withColumn("date", C.date_prefix("time"))
    n = F.count("pm2_5")
    mean = F.when(n > 0, F.sum(C.exact_decimal("pm2_5")) / n).cast("double")
    return (with_date.groupBy(*keys, "date").agg(mean.alias("pm2_5"))
            .filter(F.col("date").isNotNull()))


def explode_daily_map(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per map entry: ``*keep, day_key, precipitation_mm`` (all entries, before any check)."""
    return df.select(*keep, F.explode("readings").alias("day_key", "precipitation_mm"))


def reading_reason(sentinel: float = config.RAIN_SENTINEL) -> Column:
    """Why a daily reading is set aside (null when kept): ``invalid_date``, ``null_reading``, ``sentinel``."""
    key_ok = F.col("day_key").rlike("^[0-9]{8}$") & C.parse_temporal("day_key", "yyyyMMdd").isNotNull()
    v = F.col("precipitation_mm")
    return (F.when(~key_ok, "invalid_date")
            .when(v.isNull() | F.isnan(v), "null_reading")
            .when(v == F.lit(sentinel), "sentinel"))


def kept_readings(entries: DataFrame, keep: Sequence[str], sentinel: float = config.RAIN_SENTINEL) -> DataFrame:
    """Readings with a valid ``yyyyMMdd`` key and a value other than the sentinel: ``*keep, date, precipitation_mm``."""
    return (entries.filter(reading_reason(sentinel).isNull())
            .select(*keep, C.parse_temporal("day_key", "yyyyMMdd").alias("date"), "precipitation_mm"))


def upsert_latest(log: DataFrame, key: str = "key", value: str = "value",
                  order: Sequence[str] = ("fetched_at", "response_id")) -> DataFrame:
    """Keyed latest-value view of an appended log: per key, the value of the greatest ``order``.

    Idempotent: replaying rows already in the log changes nothing.
    """
    return log.groupBy(key).agg(F.max_by(F.col(value), F.struct(*order)).alias(value))


# --- daily logs ---------------------------------------------------------------------------------

def dedupe_rain_log(rain_log: DataFrame) -> DataFrame:
    """Rain log in true axes with exact repeats removed (differing values for a cell-day stay)."""
    return rain_observations(rain_log).distinct()


def dedupe_pm25_log(pm25_log: DataFrame) -> DataFrame:
    """PM2.5 log on grid cells with exact repeats removed (null equals null)."""
    return pm25_observations(pm25_log).distinct()


# --- cache writes --------------------------------------------------------------------------------

def cache_updates(aq: DataFrame, rain: DataFrame) -> DataFrame:
    """Keyed cache writes of valid responses: ``key, value, fetched_at, response_id``.

    ``aq`` and ``rain`` are checked responses (see :mod:`geoenrich.operators.series`).
    """
    aq_valid = with_response_cell(aq.filter(F.col("reason").isNull()))
    hourly = explode_hourly(aq_valid, ["response_id", "fetched_at", *CELL])
    pm = (daily_means(hourly, ["response_id", "fetched_at", *CELL])
          .filter(F.col("pm2_5").isNotNull())
          .select(C.pm25_key("rounded_lat", "rounded_lon", "date").alias("key"),
                  F.col("pm2_5").alias("value"), "fetched_at", "response_id"))
    rain_valid = with_response_cell(rain.filter(F.col("reason").isNull()))
    entries = explode_daily_map(rain_valid, ["response_id", "fetched_at", *CELL])
    rn = (kept_readings(entries, ["response_id", "fetched_at", *CELL])
          .select(C.rain_key("rounded_lat", "rounded_lon", "date").alias("key"),
                  F.col("precipitation_mm").alias("value"), "fetched_at", "response_id"))
    return union_series(pm, rn)


def drop_sentinel(df: DataFrame, col: str = "precipitation_mm", sentinel: float = config.RAIN_SENTINEL) -> DataFrame:
    """Drop missing-value readings marked by ``sentinel``; zero and other negatives stay."""
    return df.filter(F.col(col) != F.lit(sentinel))


def split_failed(checked: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """``(usable, rejected)`` rows of a checked table: the rejected ones carry a non-null reason."""
    return checked.filter(F.col(reason).isNull()), checked.filter(F.col(reason).isNotNull())


def union_series(*dfs: DataFrame) -> DataFrame:
    """Concatenate per-cell series by column name, keeping repeats."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
