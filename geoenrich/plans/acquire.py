"""Jobs that fetch the weather series and holiday pages. Each takes ``(spark, data_dir)``.

The transport is a parameter: by default requests go to the public services over HTTP; tests
and offline runs pass a transport that answers from recorded responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import config
from geoenrich.operators import cells as cell_ops
from geoenrich.plans.features import clean_frame
from geoenrich.sources.fetch import Transport, fetch_payloads, http_transport
from geoenrich.sources.storage import new_output_dir, output_path



def fetch_cell_series(spark: SparkSession, data_dir: str, transport: Transport | None = None,
                      partitions: int = 16) -> DataFrame:
    """Fetch the hourly PM2.5 and daily rainfall series of every distinct report cell.

    One row per request with its status and body (or transport error), written once and read
    back so that later actions never fetch again.
    """
    cells = cell_ops.distinct_cells(clean_frame(spark, data_dir))
    fetched = fetch_payloads(cell_ops.cell_requests(cells), "url", transport or http_transport(), partitions)
    out = output_path(new_output_dir(spark, "fetch_cell_series"), "responses")
    fetched.write.parquet(out)
    return spark.read.parquet(out)


def holiday_page_requests(spark: SparkSession, first_year: int = config.HOLIDAY_FIRST_YEAR,
                          last_year: int = config.HOLIDAY_LAST_YEAR,
                          base_url: str = config.HOLIDAY_PAGE_URL) -> DataFrame:
    """One request per calendar year: ``year, url``."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return years.select("year", F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("year").cast("string")).alias("url"))


def fetch_holiday_pages(spark: SparkSession, data_dir: str, transport: Transport | None = None) -> DataFrame:
    """Fetch one holiday page per year 2021 to 2025, keeping status and body, written once."""
    fetched = fetch_payloads(holiday_page_requests(spark), "url", transport or http_transport(), 5)
    out = output_path(new_output_dir(spark, "fetch_holiday_pages"), "pages")
    fetched.write.parquet(out)
    return spark.read.parquet(out)
