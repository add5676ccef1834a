"""Row-count reconciliation between two layers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "table_name string, bronze_count long, silver_count long, status string, logged_at timestamp_ntz"


def reconciliation_log(
    spark: SparkSession, counts: Sequence[tuple], logged_at: dt.datetime
) -> DataFrame:
    """One row per table: both counts, ``PASS`` only when they are equal, and the run clock.

    ``counts`` holds one ``(table, bronze_count, silver_count[, failed])`` tuple per
    table, so the log has one row per table whatever the data size; a table whose
    job failed is always ``FAIL``.
    """
    rows = []
    for entry in counts:
        t, b, s = entry[:3]
        failed = bool(entry[3]) if len(entry) > 3 else False
        rows.append((t, int(b), int(s), "PASS" if int(b) == int(s) and not failed else "FAIL", logged_at))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def reconcile_counts(table: str, bronze: DataFrame, silver: DataFrame, logged_at: dt.datetime) -> DataFrame:
    """Lazy reconciliation entry of one table from its two frames (two counts, one row)."""
    b = bronze.select(F.lit(1).alias("_b"), F.lit(None).cast("int").alias("_s"))
    s = silver.select(F.lit(None).cast("int").alias("_b"), F.lit(1).alias("_s"))
    counts = b.unionByName(s).agg(
        F.count("_b").alias("bronze_count"), F.count("_s").alias("silver_count")
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        "bronze_count",
        "silver_count",
        F.when(F.col("bronze_count") == F.col("silver_count"), "PASS").otherwise("FAIL").alias("status"),
        F.lit(logged_at).cast("timestamp_ntz").alias("logged_at"),
    )


def reconcile_summary(log: DataFrame) -> DataFrame:
    """``(tables, passed, failed)`` over a reconciliation log."""
    passed = (F.col("status") == "PASS") & (F.col("bronze_count") == F.col("silver_count"))
    return log.agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(passed).cast("long").alias("passed"),
        F.count_if(~passed).cast("long").alias("failed"),
    )
