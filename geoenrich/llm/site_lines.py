"""Drop lines that a site repeats on many of its pages.

For every host, the pages that contain a line are divided by all pages of the host. Lines above a
ratio are boilerplate there, though they may be content elsewhere. A page has a bounded number of
lines, so a host can only have so many lines on a given share of its pages; each host's boilerplate
fits in one row, and pages meet it in a single join.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.frames import free_names, stored
from geoenrich.llm.page_blocks import leaf_blocks

MAX_SHARE = 0.1
MIN_PAGES = 2


def page_lines(html: Column) -> Column:
    """The text lines of a page, one per leaf block; a null or empty page has none."""
    @F.arrow_udf("array<string>")
    def lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[b.text for b in leaf_blocks(h.as_py())] for h in batch], pa.list_(pa.string()))

    return lines.asNondeterministic()(html)


def boilerplate(pages: DataFrame, host_col: str, lines_col: str, max_share: float = MAX_SHARE,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``host``: hashes of the ``lines`` on more than ``max_share`` of its pages, and on ``min_pages`` at least."""
    host = F.col(host_col).alias("host")
    distinct = F.array_distinct(F.transform(F.col(lines_col), lambda x: F.xxhash64(x)))
    counts = pages.select(host, F.explode(distinct).alias("line")).groupBy("host", "line").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_pages)
    totals = pages.groupBy(host).agg(F.count("*").alias("pages")).withColumnRenamed("host", "site")
    return counts.join(totals, F.col("host").eqNullSafe(F.col("site"))).where(
        F.col("n") > max_share * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(pages: DataFrame, host_col: str, lines_col: str, max_share: float = MAX_SHARE,
                    min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with the boilerplate of their host taken out of ``lines_col``; all rows stay, other lines keep their order.

    Every row counts as a page, repeated ones too. Pages without a host form a site of their own. A
    null list of lines stays null.
    """
    host, lines = free_names(pages, "boilerplate_host", "boilerplate_lines")
    known = stored(boilerplate(pages, host_col, lines_col, max_share, min_pages), "site_lines", "boilerplate").select(
        F.col("host").alias(host), F.col("lines").alias(lines))
    kept = F.filter(F.col(lines_col), lambda x: ~F.coalesce(F.array_contains(F.col(lines), F.xxhash64(x)), F.lit(False)))
    return pages.join(known, F.col(host_col).eqNullSafe(F.col(host)), "left").withColumn(lines_col, kept).drop(host, lines)
