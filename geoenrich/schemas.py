"""Declared schemas of every input and output table."""

from __future__ import annotations

from pyspark.sql import types as T

ISSUE_REPORTS = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("organization", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("photo", T.StringType()),
    T.StructField("photo_after", T.StringType()),
    T.StructField("coords", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("subdistrict", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("star", T.IntegerType()),
    T.StructField("count_reopen", T.IntegerType()),
    T.StructField("last_activity", T.StringType()),
])

CELL_MESSAGES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PM25_DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("pm2_5", T.DoubleType()),
    T.StructField("rounded_lat", T.DoubleType()),
    T.StructField("rounded_lon", T.DoubleType()),
])

# The rain log stores the longitude in ``lat`` and the latitude in ``long``.
RAIN_DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("rounded_lat", T.DoubleType()),
    T.StructField("rounded_lon", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
])

HOLIDAY_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("holiday_date", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "issue_reports": ISSUE_REPORTS,
    "cell_messages": CELL_MESSAGES,
    "aq_responses": RESPONSES,
    "rain_responses": RESPONSES,
    "pm25_daily": PM25_DAILY,
    "rain_daily": RAIN_DAILY,
    "holiday_pages": HOLIDAY_PAGES,
    "holiday_calendar": HOLIDAY_CALENDAR,
}

CLEAN_REPORTS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("subdistrict", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("type_array", T.ArrayType(T.StringType())),
])
CLEAN_COLUMNS: tuple[str, ...] = tuple(CLEAN_REPORTS.fieldNames())

FEATURES = T.StructType(CLEAN_REPORTS.fields + [
    T.StructField("holiday_this_week", T.BooleanType()),
    T.StructField("avg_precipitation_7days", T.DoubleType()),
    T.StructField("pm2_5", T.DoubleType()),
])
FEATURE_COLUMNS: tuple[str, ...] = tuple(FEATURES.fieldNames())
