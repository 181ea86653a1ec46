"""Grid cells of reports and the messages that announce them to the weather consumers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich import config
from geoenrich.functions import columns as C
from geoenrich.operators.enrich import with_cell

CELL = ("rounded_lat", "rounded_lon")


def located(df: DataFrame, lat: str = "lat", lon: str = "long") -> DataFrame:
    """Rows with both coordinates, with their grid cell added."""
    return with_cell(df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()), lat, lon)


def report_cells(clean: DataFrame) -> DataFrame:
    """Distinct grid cells of located clean rows with ``reports``, the rows in each."""
    return located(clean).groupBy(*CELL).agg(F.count(F.lit(1)).alias("reports"))


def distinct_cells(clean: DataFrame) -> DataFrame:
    """Distinct grid cells of located clean rows."""
    return located(clean).select(*CELL).distinct()


def cell_messages(cells: DataFrame) -> DataFrame:
    """One unkeyed JSON message per cell: ``lat, lon, key, value``."""
    return cells.select(F.col("rounded_lat").alias("lat"), F.col("rounded_lon").alias("lon"),
                        F.lit(None).cast("binary").alias("key"),
                        C.encode_cell("rounded_lat", "rounded_lon").alias("value"))


def fill_template(template: str, values: dict) -> Column:
    """Text from a template with ``{name}`` placeholders, each replaced by a column or text."""
    parts = [p for p in re.split(r"(\{\w+\})", template) if p]
    cols = []
    for p in parts:
        name = p[1:-1] if p.startswith("{") and p.endswith("}") else None
        v = values.get(name, p) if name else p
        cols.append(F.lit(v) if isinstance(v, str) else v)
    return F.concat(*cols)


def request_queries(cells: DataFrame) -> DataFrame:
    """PM2.5 and rainfall request query strings of each cell."""
    lat, lon = C.decimal_text("rounded_lat"), C.decimal_text("rounded_lon")
    start, end = config.SERIES_START, config.SERIES_END
    aq = fill_template(config.AQ_QUERY_TEMPLATE, {"lat": lat, "lon": lon, "start": start.isoformat(),
                                                  "end": end.isoformat()})
    rain = fill_template(config.RAIN_QUERY_TEMPLATE, {"lat": lat, "lon": lon,
                                                      "start": start.strftime("%Y%m%d"),
                                                      "end": end.strftime("%Y%m%d")})
    return cells.select(*CELL, aq.alias("aq_query"), rain.alias("rain_query"))


def sample_cells(cells: DataFrame, n: int = 2, seed: int = 0) -> DataFrame:
    """``n`` distinct cells picked pseudo-randomly but reproducibly for a given seed.

    Cells are ordered by a seeded hash and the first ``n`` kept; Spark runs this as a top-n
    per partition followed by a merge, so no partition is gathered whole.
    """
    return (cells.select(*CELL).distinct()
            .orderBy(F.xxhash64(F.lit(seed), *CELL), *CELL).limit(n))


def cell_requests(cells: DataFrame, aq_url: str = config.AQ_SERVICE_URL,
                  rain_url: str = config.RAIN_SERVICE_URL) -> DataFrame:
    """Two requests per cell: ``rounded_lat, rounded_lon, service, url`` (service ``aq`` or ``rain``)."""
    q = request_queries(cells)
    aq = q.select(*CELL, F.lit("aq").alias("service"), F.concat(F.lit(aq_url + "?"), "aq_query").alias("url"))
    rain = q.select(*CELL, F.lit("rain").alias("service"), F.concat(F.lit(rain_url + "?"), "rain_query").alias("url"))
    return aq.unionByName(rain)
