"""Where jobs write their tables.

Jobs write into the shared folder named by the session's ``spark.checkpoint.dir``, which a
cluster points at storage every executor can reach. Each run writes under a fresh sub-folder,
so a job never overwrites or deletes anything it did not make itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh local folder is
    created and registered as the checkpoint folder. On a cluster the setting is required.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no SparkContext; use its setting
        base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not base:
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
        return base.rstrip("/")
    base = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not _is_local_master(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach; "
            "jobs write their tables and checkpoints there")
    base = tempfile.mkdtemp(prefix="geoenrich-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` inside the shared folder."""
    return _join(shared_dir(spark), "geoenrich", job, uuid.uuid4().hex)


def output_path(base: str, *parts: str) -> str:
    """Path of a table inside a job's output folder."""
    return _join(base, *parts)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file, in any store; it is an error if it does not exist."""
    fs, where = _file_system(spark, path)
    return bool(fs.getFileStatus(where).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(output_path(path, "_SUCCESS"))
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def write_once(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> bool:
    """Write ``df`` to ``path``, as Parquet or another format, unless a finished write is already there.

    Returns whether it wrote. Every attempt writes to a hidden folder of its own, which is renamed
    to ``path`` once it is complete. Files of a failed attempt are never read, and the retry writes
    all rows anew; nothing is deleted. Use it where a step may run again with the same input (a
    replayed stream batch).
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = output_path(parent, f"_attempt-{name}-{uuid.uuid4().hex}")
    df.write.format(fmt).options(**options).save(attempt)
    fs, source = _file_system(spark, attempt)
    _, target = _file_system(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"{path} holds an unfinished write; move it away and run the batch again")
    return True


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` sub-folders directly under ``path`` (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = f"{column}="
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]
