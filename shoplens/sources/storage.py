"""Small helpers over Hadoop-compatible storage (local disk, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder ``path`` holds finished data files, with or without a marker."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and any(
        not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hpath))


def load_folder(path: str, load_id: str) -> str:
    """Where the rows of one append to the table folder ``path`` lie."""
    return f"{path.rstrip('/')}/load-{load_id}"


def append_whole(rows: DataFrame, path: str, load_id: str | None = None) -> None:
    """Add ``rows`` to the Parquet table folder ``path`` in one step.

    They are written to a folder that readers skip, as its name starts with an underscore,
    and get their place by one rename. An append stopped before that never shows; its rerun
    writes a folder of its own. The storage must rename folders in one step, as HDFS and
    local disks do; on an object store, readers may see part of an append meanwhile.
    """
    spark = rows.sparkSession
    hidden = f"{path.rstrip('/')}/_loading-{uuid.uuid4().hex}"
    rows.write.parquet(hidden)
    fs, source = _fs_and_path(spark, hidden)
    _, target = _fs_and_path(spark, load_folder(path, load_id or uuid.uuid4().hex))
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"{target.toString()} exists or can't be written")


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a Parquet table folder, with those that :func:`append_whole` added."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
