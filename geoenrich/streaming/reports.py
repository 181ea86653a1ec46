"""Streaming forms of report cleaning, label counting, cell publishing and feature building.

Each ``*_stream`` function takes a streaming DataFrame of raw reports (from Kafka, a folder, or
a table's files) and an output folder, starts the query and returns it. The jobs at the bottom
wire them to the report table's files and run them to the end of the available input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoenrich import schemas
from geoenrich.operators import cells as cell_ops
from geoenrich.operators import cleaning, enrich, messages
from geoenrich.operators.sizing import broadcast_if_small
from geoenrich.plans import sql_fragments as Q
from geoenrich.sources.storage import new_output_dir, output_path, write_once
from geoenrich.sources.tables import read_table, stream_table
from geoenrich.sources.topic import folder_messages
from geoenrich.streaming.sinks import (
    SNAPSHOT_EVERY,
    read_log,
    read_resolved,
    run_to_end,
    start_batches,
    write_batch,
    write_snapshot,
)


def clean_stream(raw: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Append the clean rows of arriving reports to the clean table at ``out/clean_reports``.

    Cleaning is row by row and keeps no state, so late rows are cleaned like any other. The file
    sink records committed batches in its own log, so a restart neither loses nor repeats rows.
    """
    clean = cleaning.clean_reports(raw)
    writer = (clean.writeStream.format("parquet")
              .option("path", output_path(out, "clean_reports"))
              .option("checkpointLocation", output_path(out, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_label_counts_stream(raw: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep running counts of clean reports per report date and label.

    A streaming aggregate without a watermark: every (date, label) count stays in the state
    store, so late rows of any age update their own date. Each batch writes the counts it
    changed; the current value of a key is the one from its latest batch.
    """
    counts = (cleaning.clean_reports(raw)
              .select("date", F.explode(F.array_distinct("type_array")).alias("label"))
              .groupBy("date", "label").agg(F.count(F.lit(1)).alias("reports")))
    updates = output_path(out, "updates")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            write_snapshot(batch.sparkSession, updates, LABEL_COUNTS, batch_id, _latest_counts)

    return start_batches(counts, process, output_path(out, "checkpoint"), available_now, output_mode="update")


LABEL_COUNTS = "date date, label string, reports bigint"


def _latest_counts(updates: DataFrame) -> DataFrame:
    return updates.groupBy("date", "label").agg(F.max_by("reports", "batch_id").alias("reports"))


def current_label_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current count of every date and label, from the newest snapshot on."""
    return _latest_counts(read_resolved(spark, output_path(out, "updates"), LABEL_COUNTS))


# Offsets of messages published by a stream: the batch id in the high bits, a per-batch
# increasing id below them, which takes 33 bits and the partition's number.
BATCH_PARTITIONS = 256
BATCH_OFFSET_BITS = 41


def new_cells_stream(raw: DataFrame, out: str, topic_path: str | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Publish each grid cell to the cell topic the first time a clean report in it arrives.

    Every batch is reduced to its distinct cells, with a partial aggregate before the shuffle so that
    a hot cell costs no more than others, and leaves out the cells that earlier batches published. The
    topic itself is the memory across batches and restarts. Snapshots of it keep the published cells in few files;
    they are bounded by the grid.
    """
    topic = topic_path or output_path(out, "cell_topic")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch looks at earlier batches only, and gets the same offsets from its id.
        spark = batch.sparkSession
        earlier = read_resolved(spark, topic, "value binary", batch_id - 1)
        new = cell_ops.cell_messages(cell_ops.distinct_cells(batch)).join(earlier.select("value"), "value", "left_anti")
        write_once(folder_messages(new.coalesce(BATCH_PARTITIONS), batch_id << BATCH_OFFSET_BITS),
                   output_path(topic, f"batch_id={batch_id}"))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            write_snapshot(spark, topic, "value binary", batch_id, lambda published: published)

    return start_batches(cleaning.clean_reports(raw), publish, output_path(out, "checkpoint"), available_now)


def published_cells(spark: SparkSession, topic: str) -> DataFrame:
    lat, lon, _ = messages.decode_cell(F.col("value"))
    return read_log(spark, topic, schemas.CELL_MESSAGES).select(lat.alias("lat"), lon.alias("lon"))


def build_features_stream(raw: DataFrame, holidays: DataFrame, rain: DataFrame, pm25: DataFrame,
                          out: str, available_now: bool = True) -> StreamingQuery:
    """Enrich arriving reports against static side tables and append the feature rows.

    The side tables (holiday week flags, and the rain stats and PM2.5 rows of each cell-day) are
    prepared once and written beside the output. A micro-batch meets them in one inner join, in which
    a small batch can be the broadcast side.
    Identical clean reports collapse across batches: ``dropDuplicates`` on the nine clean
    columns remembers every report already enriched (use the RocksDB state store for large
    volumes). Each batch is enriched with the batch operators and written idempotently.
    """
    spark = raw.sparkSession
    prepared = []
    for name, df in zip(("week_flags", "cell_days"), enrich.side_inputs(holidays, rain, pm25), strict=True):
        # Written once per output folder: a restarted stream keeps enriching against the same tables.
        path = output_path(out, "side", name)
        write_once(df, path)
        prepared.append(spark.read.schema(df.schema).parquet(path))
    flags, weather = prepared
    flags = broadcast_if_small(flags, enrich.MAX_BROADCAST_WEEKS)
    clean = cleaning.clean_reports(raw).dropDuplicates(list(schemas.CLEAN_COLUMNS))
    target = output_path(out, "features")

    def process(batch: DataFrame, batch_id: int) -> None:
        feats = enrich.enrich_with(batch, flags, weather, collapse=False)
        write_batch(feats, target, batch_id)

    return start_batches(clean, process, output_path(out, "checkpoint"), available_now)


# --- jobs over the report table's files --------------------------------------------------------

def stream_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the report export as a stream, appending validated rows to the clean table."""
    out = new_output_dir(spark, "stream_clean_reports")
    run_to_end(clean_stream(stream_table(spark, data_dir, "issue_reports"), out))
    return spark.read.schema(schemas.CLEAN_REPORTS).parquet(output_path(out, "clean_reports"))


def stream_daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of clean reports per report date and label, late rows included."""
    out = new_output_dir(spark, "stream_daily_label_counts")
    run_to_end(daily_label_counts_stream(stream_table(spark, data_dir, "issue_reports"), out))
    return current_label_counts(spark, out)


def stream_new_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each grid cell once, when its first clean report arrives."""
    out = new_output_dir(spark, "stream_new_cells")
    run_to_end(new_cells_stream(stream_table(spark, data_dir, "issue_reports"), out))
    return published_cells(spark, output_path(out, "cell_topic"))


def stream_build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reports as they stream in against the static holiday, rainfall and PM2.5 tables."""
    out = new_output_dir(spark, "stream_build_features")
    holidays = read_table(spark, data_dir, "holiday_calendar")
    rain = read_table(spark, data_dir, "rain_daily")
    pm25 = read_table(spark, data_dir, "pm25_daily")
    run_to_end(build_features_stream(stream_table(spark, data_dir, "issue_reports"),
                                     holidays, rain, pm25, out))
    log = read_log(spark, output_path(out, "features"), schemas.FEATURES)
    return log.select(*schemas.FEATURE_COLUMNS)


# --- check SQL of the final results ------------------------------------------------------------

STREAM_CLEAN_REPORTS_SQL = Q.CLEAN_REPORTS_SQL

STREAM_DAILY_LABEL_COUNTS_SQL = f"""
SELECT date, label, count(*)::BIGINT AS reports
FROM (SELECT date, unnest(list_distinct(type_array)) AS label FROM ({Q.CLEAN_REPORTS_SQL})) GROUP BY ALL
"""

STREAM_NEW_CELLS_SQL = f"""
SELECT DISTINCT rounded_lat AS lat, rounded_lon AS lon FROM ({Q.CLEAN_CELLS_SQL})
WHERE lat IS NOT NULL AND long IS NOT NULL
"""

STREAM_BUILD_FEATURES_SQL = Q.FEATURES_SQL
