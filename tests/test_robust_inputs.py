"""Odd payloads, stream sources by URL, interrupted batches and message numbers, on rows made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.operators import cells, series
from geoenrich.sources.storage import write_once
from geoenrich.sources.tables import stream_table
from geoenrich.sources.topic import folder_messages
from geoenrich.streaming import reports


def test_one_bad_reading_does_not_lose_the_response(spark):
    aq = '{"hourly":{"time":["a","b","c","d"],"pm2_5":[1.5,"3.5",null,{"x":1}]}}'
    rain = '{"properties":{"parameter":{"PRECTOTCORR":{"20240101":2,"20240102":"3.5","20240103":null}}}}'
    rows = spark.createDataFrame([(200, aq, rain), (None, aq, rain), (200, aq + "x", rain + "{}")], "status int, aq string, rain string")
    got = series.check_aq_responses(rows.withColumn("body", F.col("aq"))).select("reason", "values").collect()
    assert [r.reason for r in got] == [None, "status", "invalid_json"]
    assert got[0]["values"] == [1.5, None, None, None]
    got = series.check_rain_responses(rows.withColumn("body", F.col("rain"))).select("reason", "readings").collect()
    assert [r.reason for r in got] == [None, "status", "invalid_json"]
    assert got[0].readings == {"20240101": 2.0, "20240102": None, "20240103": None}


def test_streams_a_folder_table_by_url(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(schemas.TABLES, "rows", spark.range(1).schema)
    spark.range(40).repartition(3).write.parquet(str(tmp_path / "rows.parquet"))
    for i, base in enumerate((str(tmp_path), f"file://{tmp_path}")):
        query = stream_table(spark, base, "rows").writeStream.format("memory").queryName(f"rows_{i}").trigger(
            availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"rows_{i}").count() == 40
    with pytest.raises(Exception, match="missing"):
        stream_table(spark, str(tmp_path / "missing"), "rows")


def test_an_interrupted_batch_is_written_once(spark, tmp_path):
    folder = tmp_path / "log" / "batch_id=1"
    spark.range(5).write.parquet(str(tmp_path / "log" / "_attempt-batch_id=1-dead"))  # died before it was renamed
    assert write_once(spark.range(5), str(folder))
    assert not write_once(spark.range(5), str(folder))
    assert spark.read.parquet(str(tmp_path / "log" / "batch_id=*")).count() == 5


def test_message_offsets_of_wide_batches_differ(spark):
    rows = spark.range(1200).select((F.col("id") / 100).alias("rounded_lat"), F.lit(1.0).alias("rounded_lon")).repartition(600)
    offsets = [r.offset for b in (0, 1) for r in folder_messages(
        cells.cell_messages(rows).coalesce(reports.BATCH_PARTITIONS), b << reports.BATCH_OFFSET_BITS).collect()]
    assert len(set(offsets)) == 2400
