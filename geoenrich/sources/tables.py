"""Reading the input tables and writing CSV and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich import schemas
from geoenrich.sources.storage import is_folder, output_path, write_once


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema (text stays text)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


# CSV options that keep text unchanged on a round trip: no trimming, quotes doubled,
# quoted newlines allowed, and an empty string kept apart from null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "PERMISSIVE",
    # Null is written as an unquoted empty field and empty text as "". Reading with a null marker
    # that no field holds keeps the two apart: only the unquoted empty field reads back as null.
    "nullValue": "\u0000",
}

# A file with quoted newlines is read by one task, so no file may grow with the table.
ROWS_PER_FILE = 200_000


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV written by :func:`export_csv`; infer types only when no schema is given.

    Quoted newlines are allowed, so a file is read by one task; exports are split into files of ``ROWS_PER_FILE``.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Cast every array column to ``[a, b]`` text, as CSV cannot hold arrays."""
    return df.withColumns({
        f.name: F.col(f.name).cast("string")
        for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)
    })


def export_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists",
               rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write headered CSV (one header per file) to ``path``; arrays become ``[a, b]`` text.

    A file has at most ``rows_per_file`` rows, unless ``single_file`` asks for all in one.
    By default the write fails if ``path`` exists; pass ``mode="overwrite"`` only for a folder the
    caller made for this output.
    """
    out = stringify_arrays(df)
    if single_file:
        out = out.coalesce(1)
    most = 0 if single_file else rows_per_file  # 0: no limit
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=most).csv(path)


def append_csv(df: DataFrame, path: str, batch: str | None = None) -> None:
    """Append a batch of rows as new CSV files under ``path`` (each file has its header).

    A named ``batch`` gets a folder of its own and is appended once: doing so again, say in a job that is retried,
    adds nothing.
    """
    rows = stringify_arrays(df)
    if batch is None:
        rows.write.mode("append").options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    else:
        write_once(rows, output_path(path, batch), "csv", **CSV_WRITE_OPTIONS, maxRecordsPerFile=str(ROWS_PER_FILE))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet to ``path``; by default the write fails if ``path`` exists."""
    df.write.mode(mode).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a stream of the files that arrive for it, with its declared schema.

    A table stored as one ``<name>.parquet`` file beside others is picked out of ``data_dir`` by
    name; a table stored as a folder is streamed from that folder.
    """
    schema = schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
