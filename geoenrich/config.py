"""Constants and defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

# The 21 report labels a clean report may carry, in their canonical order.
# Some are substrings of others, so they are always matched exactly.
ALLOWED_LABELS: tuple[str, ...] = (
    "ป้ายจราจร", "เสียงรบกวน", "สะพาน", "PM2.5", "กีดขวาง", "ห้องน้ำ", "ทางเท้า",
    "ต้นไม้", "การเดินทาง", "คนจรจัด", "ป้าย", "ความสะอาด", "คลอง", "แสงสว่าง",
    "น้ำท่วม", "ท่อระบายน้ำ", "ถนน", "จราจร", "ความปลอดภัย", "สายไฟ", "สัตว์จรจัด",
)

# Reports dated on or before this day are dropped by cleaning.
CLEAN_CUTOFF = "2022-09-01"
# Columns that must be present and must not hold a link (a sign of a shifted row).
LINK_CHECKED_COLUMNS: tuple[str, ...] = ("type", "coords", "subdistrict", "district", "province", "timestamp")
LINK_PREFIX = "https:"
AREA_COLUMNS: tuple[str, ...] = ("subdistrict", "district", "province")
PHOTO_COLUMNS: tuple[str, ...] = ("photo", "photo_after")
MIN_NON_NULL = 5

# Grid cells are latitude and longitude rounded half-up to this many decimals (about 1.1 km).
GRID_PRECISION = 2
# The trailing rainfall mean covers [date - LOOKBACK_DAYS, date], both ends included.
LOOKBACK_DAYS = 7
# Feature values are rounded half-up to this many decimals.
FEATURE_SCALE = 2

# Latitudes and longitudes of Thailand; reports from elsewhere have wrong coordinates.
COUNTRY_LAT = (5.6, 20.5)
COUNTRY_LON = (97.3, 105.7)

# Range of the weather series the consumers request.
SERIES_START = dt.date(2022, 9, 2)
SERIES_END = dt.date(2025, 1, 16)
# Missing-day marker in the daily rainfall service.
RAIN_SENTINEL = -999.0
RAIN_PARAMETER = "PRECTOTCORR"
PM25_METRIC = "pm2_5"
LOCAL_TIMEZONE = "Asia/Bangkok"

# Request query strings of the two weather services (values filled per cell).
AQ_QUERY_TEMPLATE = (
    "latitude={lat}&longitude={lon}&hourly=pm2_5&start_date={start}&end_date={end}"
    "&timezone=Asia%2FBangkok"
)
RAIN_QUERY_TEMPLATE = (
    "parameters=PRECTOTCORR&community=RE&longitude={lon}&latitude={lat}&start={start}"
    "&end={end}&format=JSON"
)

# Holiday pages are fetched for these years, inclusive.
HOLIDAY_FIRST_YEAR = 2021
HOLIDAY_LAST_YEAR = 2025

# English month abbreviations, January first.
MONTH_ABBREVIATIONS: tuple[str, ...] = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# Default topic name of the cell messages.
CELL_TOPIC = "coordinates-topic"

# Public services the acquisition jobs query: hourly air quality, daily rainfall, and the
# yearly holiday pages (the year is appended as the last path segment).
AQ_SERVICE_URL = "https://air-quality-api.open-meteo.com/v1/air-quality"
RAIN_SERVICE_URL = "https://power.larc.nasa.gov/api/temporal/daily/point"
HOLIDAY_PAGE_URL = "https://www.officeholidays.com/countries/thailand/bangkok"

# Status text of a finished ticket in the report export.
FINISHED_STATE = "เสร็จสิ้น"
