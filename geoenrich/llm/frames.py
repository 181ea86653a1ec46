"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoenrich.sources.storage import new_output_dir, output_path


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not have yet, so that added columns cannot clash."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def stored(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it from there.

    This cuts the lineage: later steps read the table instead of computing it again, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = output_path(new_output_dir(spark, job), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
