"""The cell topic: publishing and subscribing to cell messages.

With the Kafka connector on the classpath the topic is a Kafka topic; otherwise (and in tests)
it is a folder of Parquet files with the same ``key, value`` columns, which Structured
Streaming reads as a file source.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import config, schemas


def folder_messages(messages: DataFrame, base_offset: int, topic: str = config.CELL_TOPIC) -> DataFrame:
    """Messages in the topic table's layout, with offsets from ``base_offset`` upwards.

    Offsets are unique and increase within each partition (like Kafka offsets across several
    partitions), but need not be contiguous.
    """
    return messages.select(
        (F.lit(base_offset) + F.monotonically_increasing_id()).alias("offset"),
        F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        F.current_timestamp().alias("ts"), "key", "value")


def next_offset(spark: SparkSession, path: str) -> int:
    """One past the greatest offset already in a folder topic (0 for a new topic)."""
    try:
        top = spark.read.schema(schemas.CELL_MESSAGES).parquet(path).agg(F.max("offset")).first()[0]
    except AnalysisException:
        return 0
    return 0 if top is None else int(top) + 1


def write_cell_messages(messages: DataFrame, path: str | None = None, fmt: str = "parquet",
                        options: dict | None = None, base_offset: int | None = None) -> None:
    """Publish ``key, value`` messages to Kafka (``fmt="kafka"``, ``options`` with the servers) or a folder.

    A folder topic is written in the topic table's layout; its offsets start after the greatest
    offset already there, or at ``base_offset`` when given (a stream passes one per batch so that
    a replayed batch gets the same offsets).
    """
    if fmt == "kafka":
        opts = {"topic": config.CELL_TOPIC, **(options or {})}
        messages.select("key", "value").write.format("kafka").options(**opts).save()
        return
    spark = messages.sparkSession
    start = next_offset(spark, path) if base_offset is None else base_offset
    folder_messages(messages, start).write.mode("append").format(fmt).options(**(options or {})).save(path)


def read_cell_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                     options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the cell topic from its earliest message.

    A Kafka topic yields Kafka's columns (``offset``, ``value``, ...); a folder topic is read with
    the topic table's schema.
    """
    if fmt == "kafka":
        opts = {"subscribe": config.CELL_TOPIC, "startingOffsets": "earliest", **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(schemas.CELL_MESSAGES).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)
