"""Source tables and landed topic tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import DIMENSIONS

# Landed topic tables: every one carries msgPartition, msgOffset, msgTime and one payload column.
TOPIC_PAYLOAD = {"access_log": "line", "cart_messages": "json", "review_messages": "json",
                 "change_messages": "value"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def path_stamp(spark: SparkSession, path: str) -> tuple | None:
    """Changes when files under ``path`` do, on any file system; null where there is nothing."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    content = files.getContentSummary(where)
    return files.getFileStatus(where).getModificationTime(), content.getLength(), content.getFileCount()


_READS: dict = {}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the warehouse input folder (the resolved reader is reused until files change)."""
    path = table_path(base, name)
    key = (id(spark), path, path_stamp(spark, path))
    if key not in _READS:
        _READS[key] = spark.read.parquet(path)
    return _READS[key]


def require_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table that a job cannot run without, failing at once with a clear message."""
    path = table_path(base, name)
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"required table {name!r} is missing at {path}")
    return spark.read.parquet(path)


def read_source_snapshot(spark: SparkSession, base: str, table: str = "goods") -> DataFrame:
    """Read one source table in full, projected to its dimension columns, nulls kept.

    Parquet splits the read across tasks by row group, so every row is read
    exactly once whatever the parallelism.
    """
    cols = [name for name, _ in DIMENSIONS[table]["typed"]]
    typed = DIMENSIONS[table]["typed"]
    df = read_table(spark, base, table)
    return df.select(*[df[name].cast(kind).alias(name) for name, kind in typed]).select(*cols)


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, partition_column: str,
                       lower: int, upper: int, partitions: int,
                       properties: dict | None = None) -> DataFrame:
    """Read a source table from a database with a partitioned range scan on ``partition_column``.

    Spark issues one query per key range (rows outside [lower, upper] fall in
    the first or last range), so no row is lost or doubled for any
    ``partitions``. Only the dimension columns are selected, and the
    projection is pushed into each range query.
    """
    typed = DIMENSIONS[table]["typed"]
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return df.select(*[df[name].cast(kind).alias(name) for name, kind in typed])
