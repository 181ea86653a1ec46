"""Jobs that clean reports and build the feature table. Each takes ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that must write a table write it
to a fresh folder in the session's shared folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich import schemas
from geoenrich.functions import columns as C
from geoenrich.operators import cleaning, enrich
from geoenrich.plans import sql_fragments as Q
from geoenrich.sources.storage import new_output_dir, output_path
from geoenrich.sources.tables import export_csv, read_table, scan_csv


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issue_reports")


def load_side_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The holiday calendar, the rain log and the PM2.5 log."""
    return (read_table(spark, data_dir, "holiday_calendar"),
            read_table(spark, data_dir, "rain_daily"),
            read_table(spark, data_dir, "pm25_daily"))


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean report rows, computed lazily from the report export."""
    return cleaning.clean_reports(load_reports(spark, data_dir))


def features_frame(spark: SparkSession, data_dir: str, with_indicators: bool = False) -> DataFrame:
    """The feature rows, computed lazily in one lineage from the raw export."""
    holidays, rain, pm25 = load_side_tables(spark, data_dir)
    return enrich.enrich(clean_frame(spark, data_dir), holidays, rain, pm25,
                         with_indicators=with_indicators)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# --- clean_reports ---------------------------------------------------------------------------

CLEAN_REPORTS_SQL = Q.CLEAN_REPORTS_SQL


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the report export and write the nine-column clean table."""
    out = new_output_dir(spark, "clean_reports")
    return _write_and_read(spark, clean_frame(spark, data_dir), output_path(out, "clean_reports"))


# --- report_stage_counts -----------------------------------------------------------------------

REPORT_STAGE_COUNTS_SQL = f"""
WITH r AS ({Q.RAW_STAGES_SQL})
SELECT * FROM (VALUES
  ('raw', (SELECT count(*) FROM r)),
  ('sparse', (SELECT count(*) FROM r WHERE s_sparse)),
  ('unlabelled', (SELECT count(*) FROM r WHERE s_sparse AND s_unlabelled)),
  ('date', (SELECT count(*) FROM r WHERE s_sparse AND s_unlabelled AND s_date)),
  ('areas', (SELECT count(*) FROM r WHERE s_sparse AND s_unlabelled AND s_date AND s_areas)),
  ('links', (SELECT count(*) FROM r WHERE s_sparse AND s_unlabelled AND s_date AND s_areas AND s_links)),
  ('labels', (SELECT count(*) FROM r WHERE s_sparse AND s_unlabelled AND s_date AND s_areas AND s_links AND s_labels))
) AS t(stage, rows)
"""


def report_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning rule, counted in one pass over the export."""
    return cleaning.stage_counts(load_reports(spark, data_dir))


# --- quarantine_reports ------------------------------------------------------------------------

QUARANTINE_REPORTS_SQL = f"""
SELECT ticket_id,
  CASE WHEN NOT s_sparse THEN 'sparse' WHEN NOT s_unlabelled THEN 'unlabelled'
       WHEN NOT s_date THEN 'date' WHEN NOT s_areas THEN 'areas'
       WHEN NOT s_links THEN 'links' ELSE 'labels' END AS reason
FROM ({Q.RAW_STAGES_SQL})
WHERE NOT (s_sparse AND s_unlabelled AND s_date AND s_areas AND s_links AND s_labels)
"""


def quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and, beside it, every rejected report with the first rule it fails."""
    raw = load_reports(spark, data_dir)
    out = new_output_dir(spark, "quarantine_reports")
    cleaning.clean_reports(raw).write.parquet(output_path(out, "clean_reports"))
    return _write_and_read(spark, cleaning.quarantine(raw), output_path(out, "quarantine"))


# --- build_features ----------------------------------------------------------------------------

BUILD_FEATURES_SQL = Q.FEATURES_SQL


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich in one lineage, then write the feature table."""
    out = new_output_dir(spark, "build_features")
    return _write_and_read(spark, features_frame(spark, data_dir), output_path(out, "features"))


# --- enrich_clean_reports ----------------------------------------------------------------------

ENRICH_CLEAN_REPORTS_SQL = Q.FEATURES_SQL


def enrich_clean_reports(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Two stages: write the clean table, read it back with its declared schema, enrich, write.

    ``fmt="csv"`` passes the clean table through headered CSV, with labels written as ``[a, b]``
    and parsed back; the result is the same as through Parquet.
    """
    out = new_output_dir(spark, "enrich_clean_reports")
    clean_path = output_path(out, "clean_reports")
    if fmt == "csv":
        export_csv(clean_frame(spark, data_dir), clean_path)
        text = T.StructType([f if f.name != "type_array" else T.StructField("type_array", T.StringType())
                             for f in schemas.CLEAN_REPORTS.fields])
        clean = scan_csv(spark, clean_path, text).withColumn("type_array", C.parse_label_list("type_array"))
    else:
        clean_frame(spark, data_dir).write.parquet(clean_path)
        clean = spark.read.schema(schemas.CLEAN_REPORTS).parquet(clean_path)
    holidays, rain, pm25 = load_side_tables(spark, data_dir)
    feats = enrich.enrich(clean, holidays, rain, pm25)
    return _write_and_read(spark, feats, output_path(out, "features"))


# --- export_features_csv -----------------------------------------------------------------------

def _csv_text(col: str, dtype: str) -> str:
    if dtype == "list":
        return f"('[' || array_to_string({col}, ', ') || ']')"
    if dtype == "bool":
        return f"(CASE WHEN {col} THEN 'true' ELSE 'false' END)"
    if dtype == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    return f"({col})::VARCHAR"


EXPORT_FEATURES_CSV_SQL = f"""
SELECT {_csv_text('year', 'int')} AS year, {_csv_text('week', 'int')} AS week,
  {_csv_text('date', 'date')} AS date, {_csv_text('lat', 'double')} AS lat,
  {_csv_text('long', 'double')} AS long, subdistrict, district, province,
  {_csv_text('type_array', 'list')} AS type_array,
  {_csv_text('holiday_this_week', 'bool')} AS holiday_this_week,
  {_csv_text('avg_precipitation_7days', 'double')} AS avg_precipitation_7days,
  {_csv_text('pm2_5', 'double')} AS pm2_5
FROM ({Q.FEATURES_SQL})
"""

FEATURES_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in schemas.FEATURE_COLUMNS])


def export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as headered CSV (arrays as ``[a, b]``) and return it read back as text."""
    out = output_path(new_output_dir(spark, "export_features_csv"), "features_csv")
    # The folder is new to this run; overwriting it replaces only what this job writes there.
    export_csv(features_frame(spark, data_dir), out, mode="overwrite")
    return scan_csv(spark, out, FEATURES_TEXT_SCHEMA)


# --- holiday_week_reports ----------------------------------------------------------------------

HOLIDAY_WEEK_REPORTS_SQL = f"SELECT * FROM ({Q.FEATURES_SQL}) WHERE holiday_this_week"


def holiday_week_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of reports made in a week that holds a holiday."""
    return features_frame(spark, data_dir).filter(F.col("holiday_this_week"))
