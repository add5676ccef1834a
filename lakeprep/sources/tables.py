"""Reading raw tables and writing result tables.

Result tables are written as numbered versions, ``<table>/version=<n>/``. A version
becomes visible only when Spark's commit has written its ``_SUCCESS`` marker, so a
job stopped midway leaves no partial table behind: readers keep seeing the previous
complete version, and a rerun simply writes the next one. Nothing is ever deleted
here; retention of old versions is left to the storage layer.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables go there. The setting must
    name storage every executor can reach; outside local mode it is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for results derived from ``source_dir`` in this application."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/lakeprep/{spark.sparkContext.applicationId}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Committed version numbers of a table, ascending."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def path_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in a folder."""
    fs, path = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)]


def _next_version(spark: SparkSession, table_root: str) -> int:
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return 1
    seen = [0]
    for status in fs.listStatus(root):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m:
            seen.append(int(m.group(1)))
    return max(seen) + 1


def write_version(df: DataFrame, table_root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of the table at ``table_root``; return its path."""
    spark = df.sparkSession
    path = f"{table_root.rstrip('/')}/version={_next_version(spark, table_root):06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_path(spark: SparkSession, table_root: str) -> str | None:
    versions = list_versions(spark, table_root)
    return f"{table_root.rstrip('/')}/version={versions[-1]:06d}" if versions else None


def read_current(spark: SparkSession, table_root: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed version of a table, or None when it has none."""
    path = current_path(spark, table_root)
    if path is None:
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_and_read(df: DataFrame, table_root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a new version and return it read back, which also cuts the lineage."""
    path = write_version(df, table_root, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


def run_each(fn: Callable, items: Iterable, workers: int = 4) -> list:
    """Apply ``fn`` to every item, submitting up to ``workers`` Spark jobs at once.

    Independent small jobs (one feed, one table) each use few tasks; submitting
    them from several driver threads lets the scheduler fill the cluster instead
    of running them one after another. Results keep the order of ``items``.
    """
    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))
