"""Jobs that keep the feature table complete and current. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.operators import enrich, repair, suggest
from geoenrich.operators.cells import located
from geoenrich.plans import acquired
from geoenrich.plans import sql_fragments as Q
from geoenrich.plans.features import clean_frame, load_reports, load_side_tables
from geoenrich.sources.storage import new_output_dir, output_path

# --- recover_rejected_reports ------------------------------------------------------------------

RECOVER_REJECTED_REPORTS_SQL = f"""
WITH areas AS (
  SELECT rounded_lat, rounded_lon, subdistrict AS s, district AS di, province AS p FROM ({Q.CLEAN_CELLS_SQL})
  WHERE rounded_lat <> 0 OR rounded_lon <> 0 GROUP BY rounded_lat, rounded_lon, subdistrict, district, province
  QUALIFY row_number() OVER (PARTITION BY rounded_lat, rounded_lon ORDER BY count(*) DESC, subdistrict, district, province) = 1),
rejected AS (
  SELECT *, {Q.coordinate(1)} AS lat, {Q.coordinate(0)} AS long,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime("timestamp", '%d/%m/%Y %H:%M')::DATE END AS other_date,
    [coalesce([a for a in {Q.LABELS_LIST} if lower(a) = lower(trim(x))][1], trim(x)) for x in labels] AS tidy,
    coalesce(starts_with(subdistrict, 'https:') OR starts_with(district, 'https:') OR starts_with(province, 'https:'), true)
      OR subdistrict IS NULL OR district IS NULL OR province IS NULL AS broken
  FROM ({Q.RAW_STAGES_SQL})
  WHERE NOT (s_sparse AND s_unlabelled AND s_date AND s_areas AND s_links AND s_labels)),
repaired AS (
  SELECT r.* EXCLUDE (subdistrict, district, province, d), coalesce(other_date, d) AS date, s IS NOT NULL AS moved,
    coalesce(s, subdistrict) AS subdistrict, coalesce(di, district) AS district, coalesce(p, province) AS province
  FROM rejected r LEFT JOIN areas a
    ON broken AND a.rounded_lat = {Q.cell('r.lat')} AND a.rounded_lon = {Q.cell('r.long')})
SELECT ticket_id, year(date)::INT AS year, weekofyear(date)::INT AS week, date, lat, long, subdistrict, district, province,
  tidy AS type_array,
  list_filter([CASE WHEN other_date IS NOT NULL THEN 'date' END, CASE WHEN tidy <> labels THEN 'labels' END,
               CASE WHEN moved THEN 'areas' END], lambda x: x IS NOT NULL) AS repairs
FROM repaired
WHERE s_unlabelled AND date > DATE '2022-09-01' AND list_has_all({Q.LABELS_LIST}, tidy)
  AND coords IS NOT NULL AND NOT starts_with(coords, 'https:') AND (moved OR NOT broken)
"""


def recover_rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that cleaning rejects only for their form, repaired, with what was changed."""
    return repair.recover_rejected(load_reports(spark, data_dir))


# --- suggest_missing_labels --------------------------------------------------------------------

def suggest_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested label for reports without one, and for the latest labelled reports as a test."""
    return suggest.suggest_labels(load_reports(spark, data_dir))


# --- feature_refresh_impact --------------------------------------------------------------------

def _changed(measure: str) -> str:
    near = f"abs(o.{measure} - n.{measure}) < 0.015" if measure != "holiday_this_week" else f"o.{measure} = n.{measure}"
    return f"bool_and(NOT ({near}))"


_SAME_REPORT = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in schemas.CLEAN_COLUMNS)
_REPORT = ", ".join(f"coalesce(o.{c}, n.{c}) AS {c}" for c in schemas.CLEAN_COLUMNS)

FEATURE_REFRESH_IMPACT_SQL = f"""
WITH o AS (SELECT DISTINCT *, true AS here FROM ({Q.FEATURES_SQL})),
n AS (SELECT DISTINCT *, true AS here FROM ({acquired.FEATURES_FROM_FETCHED_WEATHER_SQL})),
reports AS (
  SELECT {_REPORT}, bool_or(o.here) AS old, bool_or(n.here) AS new, {_changed('holiday_this_week')} AS h,
    {_changed('avg_precipitation_7days')} AS r, {_changed('pm2_5')} AS p
  FROM o FULL JOIN n ON {_SAME_REPORT} GROUP BY {', '.join(str(i + 1) for i in range(len(schemas.CLEAN_COLUMNS)))})
SELECT {Q.cell('lat')} AS rounded_lat, {Q.cell('long')} AS rounded_lon,
  count(*) FILTER (old AND new) AS kept, count(*) FILTER (old IS NULL) AS gained, count(*) FILTER (new IS NULL) AS lost,
  count(*) FILTER (old AND new AND h) AS holiday_changed, count(*) FILTER (old AND new AND r) AS rain_changed,
  count(*) FILTER (old AND new AND p) AS pm2_5_changed
FROM reports GROUP BY ALL
"""

MEASURES = {"holiday_changed": "holiday_this_week", "rain_changed": "avg_precipitation_7days", "pm2_5_changed": "pm2_5"}
# Measures are rounded to two decimals; a single step of the last one is no change.
SAME_WITHIN = 0.015


def refresh_impact(clean: DataFrame, old: tuple[DataFrame, DataFrame, DataFrame],
                   new: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Per grid cell, the reports whose feature rows stay, appear, vanish or change between two sets of side tables.

    Each set is a holiday calendar, a rain log and a PM2.5 log. Features depend only on a report's cell and day,
    so reports are counted per cell-day first, and only these counts meet the old and new values.
    """
    day = ["rounded_lat", "rounded_lon", "date"]
    counts = located(enrich.collapse_duplicates(clean)).groupBy(*day).agg(F.count("*").alias("reports"))
    path = output_path(new_output_dir(clean.sparkSession, "refresh_impact"), "cell_days")
    counts.write.parquet(path)  # used three times below
    counts = clean.sparkSession.read.schema(counts.schema).parquet(path)
    # One stand-in report for every cell-day; the grid cell of a grid cell is itself.
    none = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CLEAN_REPORTS.fields}
    stand_ins = counts.select(*[c for c in (none | {
        "date": F.col("date"), "lat": F.col("rounded_lat").alias("lat"), "long": F.col("rounded_lon").alias("long")}).values()])

    def features(side: tuple[DataFrame, DataFrame, DataFrame], name: str) -> DataFrame:
        rows = enrich.enrich(stand_ins, *side, collapse=False)
        return rows.select(F.col("lat").alias("rounded_lat"), F.col("long").alias("rounded_lon"), "date",
                           F.struct(*MEASURES.values()).alias(name)).distinct()

    def changed(measure: str) -> Column:
        a, b = F.col(f"old.{measure}"), F.col(f"new.{measure}")
        return F.min(a != b if measure == "holiday_this_week" else F.abs(a - b) >= SAME_WITHIN)

    both = features(old, "old").join(features(new, "new"), day, "full").groupBy(*day).agg(
        F.max(F.col("old").isNotNull()).alias("in_old"), F.max(F.col("new").isNotNull()).alias("in_new"),
        *[changed(measure).alias(name) for name, measure in MEASURES.items()])

    def total(condition: str, name: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("reports")).otherwise(0)).alias(name)

    return both.join(counts, day).groupBy("rounded_lat", "rounded_lon").agg(
        total("in_old and in_new", "kept"), total("not in_old", "gained"), total("not in_new", "lost"),
        *[total(f"in_old and in_new and {name}", name) for name in MEASURES])


def feature_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What newly fetched weather and holidays change in the feature rows of every grid cell."""
    return refresh_impact(clean_frame(spark, data_dir), load_side_tables(spark, data_dir),
                          acquired.fetched_side_tables(spark, data_dir))
