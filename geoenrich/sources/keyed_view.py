"""A stored table with one value per key that is updated in place of being written anew.

Keys are dealt over a fixed number of parts. An update reads the parts that hold its keys, and writes a new version
of those where a value changes. Readers take the newest version of each part. Older versions stay, unread, so a
reader never loses files under its hands and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.sources.storage import is_committed, output_path, partition_values

SCHEMA = "key string, value double, fetched_at timestamp, response_id bigint"
PARTS = 64


def _newest(spark: SparkSession, path: str) -> tuple[dict[int, int], int]:
    """The newest finished version of every part, and the number of the next version."""
    versions = sorted(int(v) for v in partition_values(spark, path, "version"))
    done = [v for v in versions if is_committed(spark, output_path(path, f"version={v}"))]
    newest = {int(p): v for v in done for p in partition_values(spark, output_path(path, f"version={v}"), "part")}
    return newest, max(versions, default=-1) + 1


def read(spark: SparkSession, path: str, parts: set[int] | None = None) -> DataFrame:
    """The view's rows, of all parts or some: ``key, value, fetched_at, response_id``."""
    newest, _ = _newest(spark, path)
    files = [output_path(path, f"version={v}", f"part={p}") for p, v in newest.items() if parts is None or p in parts]
    return spark.read.schema(SCHEMA).parquet(*files) if files else spark.createDataFrame([], SCHEMA)


def upsert(updates: DataFrame, path: str) -> int:
    """Set the value of each key to that of its latest update, unless the view has a later one; returns the parts written.

    Later means a greater ``fetched_at``, then ``response_id``. Updates that the view has already change nothing. One
    update runs at a time.
    """
    spark = updates.sparkSession
    order = F.struct("fetched_at", "response_id")
    latest = updates.groupBy("key").agg(F.max_by(F.struct("value", "fetched_at", "response_id"), order).alias("won"))
    latest = latest.select("key", "won.*").persist()
    try:
        known = read(spark, path).select("key", order.alias("known"))
        newer = latest.join(known, "key", "left").where(F.col("known").isNull() | (order > F.col("known"))).drop("known")
        part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int")
        touched = {r.part for r in newer.select(part.alias("part")).distinct().collect()}  # PARTS rows at most
        if touched:
            _, version = _newest(spark, path)
            kept = read(spark, path, touched).join(newer.select("key"), "key", "left_anti")
            kept.unionByName(newer).withColumn("part", part).repartition("part").write.partitionBy("part").parquet(
                output_path(path, f"version={version}"))
        return len(touched)
    finally:
        latest.unpersist()
