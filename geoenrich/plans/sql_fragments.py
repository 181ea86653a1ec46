"""DuckDB SQL fragments shared by the check SQL of the jobs.

The check SQL states what each job returns in plain relational terms (band joins, group-bys),
independently of how the Spark jobs compute it. It runs over the input tables registered as
views under their table names. Rounding is half-up on a value's shortest decimal form, and
means that get rounded are computed on exact decimals, as the Spark jobs do.
"""

from __future__ import annotations

from geoenrich import config


def half_up(expr: str, scale: int = 2) -> str:
    """Half-up rounding of a double's shortest decimal form, as a double."""
    return f"(round(({expr})::VARCHAR::DECIMAL(38,18), {scale})::DOUBLE + 0.0)"


def exact(expr: str) -> str:
    return f"(({expr})::VARCHAR::DECIMAL(38,12))"


def rounded_exact_mean(total: str, count: str, scale: int = 2) -> str:
    """Half-up rounded total/count of an exact DECIMAL(38,12) total, by integer arithmetic."""
    unit = 10 ** 12
    step = 10 ** (12 - scale)
    num = f"(abs({total}) * {unit})::HUGEINT"
    return (f"(CASE WHEN ({count}) > 0 THEN sign({total}) * "
            f"(({num} * 2 + ({count}) * {step}) // (2 * ({count}) * {step}))::DOUBLE / {10 ** scale} END)")


def cell(expr: str) -> str:
    """Grid coordinate of a double (NaN is null)."""
    return f"(CASE WHEN isnan(({expr})::DOUBLE) THEN NULL ELSE {half_up(expr)} END)"


def _labels_list() -> str:
    return "[" + ", ".join(f"'{x}'" for x in config.ALLOWED_LABELS) + "]"


LABELS_LIST = _labels_list()

_DATE10 = ("CASE WHEN regexp_matches(substr(\"timestamp\", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
           "THEN try_strptime(substr(\"timestamp\", 1, 10), '%Y-%m-%d')::DATE END")


def coordinate(item: int) -> str:
    t = f"trim(string_split(coords, ',')[{item + 1}])"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


# Raw rows with the derived date and label list, and the predicate of each stage.
RAW_STAGES_SQL = f"""
SELECT *,
  (CASE WHEN "type" IS NOT NULL AND "type" <> '{{}}' THEN true ELSE false END) AS s_unlabelled,
  coalesce(d > DATE '{config.CLEAN_CUTOFF}', false) AS s_date,
  (subdistrict IS NOT NULL AND district IS NOT NULL AND province IS NOT NULL) AS s_areas,
  coalesce({' AND '.join(f'({c} IS NOT NULL AND NOT starts_with({c}, {chr(39)}https:{chr(39)}))'
                         for c in ('"type"', 'coords', 'subdistrict', 'district', 'province', '"timestamp"'))}, false) AS s_links,
  coalesce(list_has_all({LABELS_LIST}, labels), false) AS s_labels,
  ((ticket_id IS NOT NULL)::INT + ("type" IS NOT NULL)::INT + (organization IS NOT NULL)::INT
   + ("comment" IS NOT NULL)::INT + (coords IS NOT NULL)::INT + (address IS NOT NULL)::INT
   + (subdistrict IS NOT NULL)::INT + (district IS NOT NULL)::INT + (province IS NOT NULL)::INT
   + ("timestamp" IS NOT NULL)::INT + (state IS NOT NULL)::INT + (star IS NOT NULL)::INT
   + (count_reopen IS NOT NULL)::INT + (last_activity IS NOT NULL)::INT) >= 5 AS s_sparse
FROM (
  SELECT *, {_DATE10} AS d,
    string_split(replace(replace("type", '{{', ''), '}}', ''), ',') AS labels
  FROM issue_reports
)
"""

# The nine-column clean table.
CLEAN_REPORTS_SQL = f"""
SELECT year(d)::INT AS year, week(d)::INT AS week, d AS date,
  {coordinate(1)} AS lat, {coordinate(0)} AS long,
  subdistrict, district, province, labels AS type_array
FROM ({RAW_STAGES_SQL})
WHERE s_sparse AND s_unlabelled AND s_date AND s_areas AND s_links AND s_labels
"""

# Clean rows with their grid cell.
CLEAN_CELLS_SQL = f"""
SELECT *, {cell('lat')} AS rounded_lat, {cell('long')} AS rounded_lon FROM ({CLEAN_REPORTS_SQL})
"""

WEEK_START = "(date_trunc('week', ({d}) + 1)::DATE)"

HOLIDAY_DATES_SQL = """
SELECT CASE WHEN regexp_matches(holiday_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN try_strptime(holiday_date, '%Y-%m-%d')::DATE END AS hd, holiday_name
FROM holiday_calendar
"""

# Rain log in true axes (the file stores the longitude in lat and the latitude in long).
RAIN_TRUE_AXES_SQL = f"""
SELECT {cell('long')} AS rounded_lat, {cell('lat')} AS rounded_lon, date, precipitation_mm FROM rain_daily
"""

PM25_CELLS_SQL = f"""
SELECT {cell('rounded_lat')} AS rounded_lat, {cell('rounded_lon')} AS rounded_lon, date, pm2_5 FROM pm25_daily
"""

CLEAN_COLS = "year, week, date, lat, long, subdistrict, district, province, type_array"

# Feature rows with the rain row count and whether the PM2.5 value was missing.
FEATURES_WITH_INDICATORS_SQL = f"""
WITH reports AS (SELECT DISTINCT * FROM ({CLEAN_CELLS_SQL})),
weeks AS (SELECT DISTINCT {WEEK_START.format(d='hd')} AS ws FROM ({HOLIDAY_DATES_SQL}) WHERE hd IS NOT NULL),
rain AS ({RAIN_TRUE_AXES_SQL}),
looked AS (
  SELECT r.year, r.week, r.date, r.lat, r.long, r.subdistrict, r.district, r.province, r.type_array,
         r.rounded_lat, r.rounded_lon,
         count(rn.precipitation_mm) AS rain_rows,
         sum({exact('rn.precipitation_mm')}) AS rain_total
  FROM reports r LEFT JOIN rain rn
    ON rn.rounded_lat = r.rounded_lat AND rn.rounded_lon = r.rounded_lon
   AND rn.date BETWEEN r.date - 7 AND r.date
  GROUP BY ALL
)
SELECT l.year, l.week, l.date, l.lat, l.long, l.subdistrict, l.district, l.province, l.type_array,
  ({WEEK_START.format(d='l.date')} IN (SELECT ws FROM weeks)) AS holiday_this_week,
  coalesce({rounded_exact_mean('l.rain_total', 'l.rain_rows')}, 0.0) AS avg_precipitation_7days,
  coalesce({half_up('p.pm2_5')}, 0.0) AS pm2_5,
  l.rain_rows, p.pm2_5 IS NULL AS pm25_missing
FROM looked l JOIN ({PM25_CELLS_SQL}) p
  ON p.date = l.date AND p.rounded_lat = l.rounded_lat AND p.rounded_lon = l.rounded_lon
"""

FEATURES_SQL = f"""
SELECT {CLEAN_COLS}, holiday_this_week, avg_precipitation_7days, pm2_5
FROM ({FEATURES_WITH_INDICATORS_SQL})
"""


# --- topic messages and API responses ----------------------------------------------------------

MSG_TEXT = "(CASE WHEN value IS NOT NULL THEN try(decode(value)) END)"

AQ_CHECK_SQL = """
WITH a AS (SELECT *, (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS ok FROM aq_responses),
b AS (SELECT *, CASE WHEN ok THEN json_extract(body, '$.hourly.time') END AS tj,
                CASE WHEN ok THEN json_extract(body, '$.hourly.pm2_5') END AS pj FROM a)
SELECT *, CASE WHEN status <> 200 THEN 'status' WHEN NOT ok THEN 'invalid_json'
  WHEN tj IS NULL OR pj IS NULL OR json_type(tj) <> 'ARRAY' OR json_type(pj) <> 'ARRAY'
       OR json_array_length(tj) = 0 OR json_array_length(pj) = 0 THEN 'no_series'
  WHEN json_array_length(tj) <> json_array_length(pj) THEN 'unequal_lengths' END AS reason
FROM b
"""

RAIN_CHECK_SQL = """
WITH a AS (SELECT *, (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS ok FROM rain_responses),
b AS (SELECT *, CASE WHEN ok THEN json_extract(body, '$.properties.parameter.PRECTOTCORR') END AS mj FROM a)
SELECT *, CASE WHEN status <> 200 THEN 'status' WHEN NOT ok THEN 'invalid_json'
  WHEN mj IS NULL OR json_type(mj) <> 'OBJECT' OR len(json_keys(mj)) = 0 THEN 'no_series' END AS reason
FROM b
"""

AQ_READINGS_SQL = f"""
SELECT response_id, msg_offset, fetched_at, {cell('lat')} AS rounded_lat, {cell('lon')} AS rounded_lon,
  unnest(json_extract_string(tj, '$[*]')) AS t, unnest(pj::DOUBLE[]) AS v
FROM ({AQ_CHECK_SQL}) WHERE reason IS NULL
"""

RAIN_READINGS_SQL = f"""
SELECT response_id, msg_offset, fetched_at, rounded_lat, rounded_lon, k,
  strptime(k, '%Y%m%d')::DATE AS date, json_extract(mj, '/' || k)::DOUBLE AS precipitation_mm
FROM (SELECT *, {cell('lat')} AS rounded_lat, {cell('lon')} AS rounded_lon, unnest(json_keys(mj)) AS k
      FROM ({RAIN_CHECK_SQL}) WHERE reason IS NULL)
WHERE regexp_matches(k, '^[0-9]{{8}}$') AND try_strptime(k, '%Y%m%d') IS NOT NULL
"""

RAIN_KEPT_SQL = f"""
SELECT * FROM ({RAIN_READINGS_SQL}) WHERE precipitation_mm IS NOT NULL AND precipitation_mm <> -999.0
"""

AQ_LATEST_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {cell('lat')}, {cell('lon')}
                                             ORDER BY fetched_at DESC, response_id DESC) AS rn
               FROM ({AQ_CHECK_SQL}) WHERE reason IS NULL) WHERE rn = 1
"""

RAIN_LATEST_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {cell('lat')}, {cell('lon')}
                                             ORDER BY fetched_at DESC, response_id DESC) AS rn
               FROM ({RAIN_CHECK_SQL}) WHERE reason IS NULL) WHERE rn = 1
"""

DECODE_CELL_MESSAGES_SQL = f"""
WITH m AS (SELECT "offset", {MSG_TEXT} AS t FROM cell_messages),
o AS (SELECT "offset", t, (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) AS obj FROM m),
n AS (SELECT "offset", obj,
        CASE WHEN obj AND json_type(t, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN json_extract(t, '$.lat')::DOUBLE END AS lat,
        CASE WHEN obj AND json_type(t, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN json_extract(t, '$.lon')::DOUBLE END AS lon
      FROM o)
SELECT "offset",
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END AS lat,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END AS lon,
  CASE WHEN NOT obj THEN 'invalid_json' WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinates' END AS reason
FROM n
"""

# Keyed latest value of every cached daily measure.
CACHE_VALUES_SQL = f"""
WITH pm AS (
  SELECT response_id, fetched_at, rounded_lat, rounded_lon, strptime(substr(t, 1, 10), '%Y-%m-%d')::DATE AS date,
         avg(v) AS value
  FROM ({AQ_READINGS_SQL}) GROUP BY ALL
),
keyed AS (
  SELECT 'pm25:' || rounded_lat::VARCHAR || ':' || rounded_lon::VARCHAR || ':' || strftime(date, '%Y-%m-%d') AS key,
         value, fetched_at, response_id FROM pm WHERE value IS NOT NULL
  UNION ALL
  SELECT 'rain:' || rounded_lat::VARCHAR || ':' || rounded_lon::VARCHAR || ':' || strftime(date, '%Y%m%d'),
         precipitation_mm, fetched_at, response_id FROM ({RAIN_KEPT_SQL})
)
SELECT key, arg_max(value, (fetched_at, response_id)) AS value FROM keyed GROUP BY key
"""
