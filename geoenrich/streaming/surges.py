"""Watch arriving reports for grid cells that suddenly get far more of them than usual.

A stream remembers every ticket it has counted and logs, per batch, how many tickets each cell and date gained.
After each batch the cells that gained any are looked at again over their whole history, a row per date, so late
reports of any age count on their own date. Surges that overlap none told before are told.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoenrich import config
from geoenrich.operators import cells as cell_ops
from geoenrich.operators import cleaning
from geoenrich.plans import sql_fragments as Q
from geoenrich.sources.storage import new_output_dir, output_path
from geoenrich.sources.tables import stream_table
from geoenrich.streaming.sinks import SNAPSHOT_EVERY, read_log, read_resolved, run_to_end, start_batches, write_batch, write_snapshot

CELL = list(cell_ops.CELL)
USUAL_DAYS = 28       # dates before a date that tell its usual level
SURGE_FACTOR = 3      # times the usual level
SURGE_TICKETS = 3     # fewer tickets are never a surge

TICKET_COUNTS = "rounded_lat double, rounded_lon double, date date, tickets bigint"
SURGES = ("rounded_lat double, rounded_lon double, start_date date, end_date date, tickets bigint, usual_level double")


def find_surges(daily: DataFrame) -> DataFrame:
    """Unbroken runs of surge dates per cell, from the ``tickets`` of each cell and date.

    Dates without ``USUAL_DAYS`` dates after the first that cleaning keeps before them are never surge dates.
    """
    day = F.datediff("date", F.lit(config.CLEAN_CUTOFF).cast("date"))
    cell = Window.partitionBy(*CELL).orderBy("day")
    usual = F.coalesce(F.sum("tickets").over(cell.rangeBetween(-USUAL_DAYS, -1)), F.lit(0)) / USUAL_DAYS
    dates = daily.withColumn("day", day).withColumn("usual_level", usual).where(
        (F.col("tickets") >= SURGE_TICKETS) & (F.col("tickets") >= SURGE_FACTOR * F.col("usual_level")) & (F.col("day") > USUAL_DAYS))
    run = dates.withColumn("run", F.col("day") - F.row_number().over(cell))
    return run.groupBy(*CELL, "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.sum("tickets").alias("tickets"),
        F.min_by("usual_level", "day").alias("usual_level")).drop("run")


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*CELL, "date").agg(F.sum("tickets").alias("tickets"))


def surges_stream(raw: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Tell of surges as reports arrive: each once, in ``out/told``, also across restarts.

    A ticket counts once per cell and date, whatever its later versions say. The stream's state holds all tickets;
    use the RocksDB state store for large volumes.
    """
    counts, told = output_path(out, "ticket_counts"), output_path(out, "told")
    tickets = cell_ops.located(cleaning.keep_clean(raw).select("ticket_id", *cleaning.clean_columns())).select(
        *CELL, "date", "ticket_id").dropDuplicates()

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.groupBy(*CELL, "date").agg(F.count(F.lit(1)).alias("tickets")), counts, batch_id)
        gained = read_log(spark, counts, TICKET_COUNTS).where(F.col("batch_id") == batch_id).select(*CELL).distinct()
        found = find_surges(_totals(read_resolved(spark, counts, TICKET_COUNTS, batch_id).join(gained, CELL, "left_semi")))
        earlier = read_log(spark, told, SURGES).where(F.col("batch_id") < batch_id).alias("t")
        same = [F.col(f"s.{c}") == F.col(f"t.{c}") for c in CELL]
        write_batch(found.alias("s").join(
            earlier, [*same, F.col("s.start_date") <= F.col("t.end_date"), F.col("s.end_date") >= F.col("t.start_date")], "left_anti"),
            told, batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            write_snapshot(spark, counts, TICKET_COUNTS, batch_id, _totals)

    return start_batches(tickets, process, output_path(out, "checkpoint"), available_now)


def current_surges(spark: SparkSession, out: str) -> DataFrame:
    """All surges as the reports seen so far have them."""
    return find_surges(_totals(read_resolved(spark, output_path(out, "ticket_counts"), TICKET_COUNTS)))


STREAM_REPORT_SURGES_SQL = f"""
WITH kept AS (SELECT DISTINCT {Q.cell(Q.coordinate(1))} AS rounded_lat, {Q.cell(Q.coordinate(0))} AS rounded_lon, d AS date, ticket_id
  FROM ({Q.RAW_STAGES_SQL}) WHERE s_sparse AND s_unlabelled AND s_date AND s_areas AND s_links AND s_labels),
daily AS (SELECT rounded_lat, rounded_lon, date, count(*) AS tickets FROM kept
  WHERE rounded_lat IS NOT NULL AND rounded_lon IS NOT NULL GROUP BY ALL),
level AS (SELECT a.rounded_lat, a.rounded_lon, a.date, a.tickets, coalesce(sum(b.tickets), 0) / {USUAL_DAYS} AS usual_level
  FROM daily a LEFT JOIN daily b ON a.rounded_lat = b.rounded_lat AND a.rounded_lon = b.rounded_lon
    AND b.date BETWEEN a.date - {USUAL_DAYS} AND a.date - 1 GROUP BY ALL),
surge AS (SELECT *, date - row_number() OVER (PARTITION BY rounded_lat, rounded_lon ORDER BY date)::INT AS run
  FROM level WHERE tickets >= {SURGE_TICKETS} AND tickets >= {SURGE_FACTOR} * usual_level
    AND date > DATE '{config.CLEAN_CUTOFF}' + {USUAL_DAYS})
SELECT rounded_lat, rounded_lon, min(date) AS start_date, max(date) AS end_date, sum(tickets)::BIGINT AS tickets,
  arg_min(usual_level, date) AS usual_level
FROM surge GROUP BY rounded_lat, rounded_lon, run
"""


def stream_report_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the report export and return the surges it holds."""
    out = new_output_dir(spark, "stream_report_surges")
    run_to_end(surges_stream(stream_table(spark, data_dir, "issue_reports"), out))
    return current_surges(spark, out)
