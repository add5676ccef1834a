"""Data-quality reports of the freight Silver jobs, as ``(spark, raw_dir)`` jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.freight import silver as S
from lakeprep.freight.silver_tables import DOMAINS, SILVER_TABLES
from lakeprep.operators import conform as K
from lakeprep.operators.reconcile import reconcile_summary as summarise
from lakeprep.sources.tables import default_warehouse, read_current, write_and_read


def dq_violation_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of every Silver rule, one row per rule."""
    return S.all_violations(spark, raw_dir)


def dq_rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine of every dropped raw row, written next to Silver and returned."""
    root = f"{default_warehouse(spark, raw_dir)}/_dq/rejected_rows"
    return write_and_read(S.all_rejected(spark, raw_dir), root)


def dq_duplicate_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw shipment ids seen more than once."""
    return K.duplicate_groups(S.raw_table(spark, raw_dir, "shipment"), ["shipment_id"])


def dq_duplicate_composite_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw dispatch (shipment, driver, truck) triples seen more than once."""
    return K.duplicate_groups(S.raw_table(spark, raw_dir, "dispatch"), ["shipment_id", "driver_id", "truck_id"])


def dq_cross_table_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipment/tender temperature mismatches, raw and standardized."""
    return S.temperature_mismatches(S.raw_table(spark, raw_dir, "shipment"), S.silver_frame(spark, raw_dir, "tender"))


def dq_domain_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver values outside each standardized column's documented list."""
    silver = S.stored_silver(spark, raw_dir)
    return reduce(
        DataFrame.unionByName,
        [K.domain_violations(silver[t], t, cols) for t, cols in DOMAINS.items()],
    )


def dq_cast_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw values cleaning could not convert, per converted Silver column."""
    return reduce(
        DataFrame.unionByName,
        [K.cast_failures(S.raw_table(spark, raw_dir, s.name), s) for s in SILVER_TABLES],
    )


def reconcile_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tables checked, passed and failed, by the saved log of the current Silver layer."""
    S.stored_silver(spark, raw_dir)
    return summarise(read_current(spark, f"{default_warehouse(spark, raw_dir)}/_dq/reconciliation_entries"))


def dq_rejected_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dropped raw rows per table, rule and load date, to follow data quality over time."""
    return S.all_rejected(spark, raw_dir).groupBy("table_name", "column_name", "check_name", "load_date").agg(
        F.count(F.lit(1)).alias("rows")
    )


def standardize_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Audit of every value map: each distinct raw value, what it became, and its rows.

    Shows typos fixed, case folded and values passed through unchanged (unmapped)
    for the thirteen standardized Silver columns.
    """
    parts = []
    for spec in SILVER_TABLES:
        for c in spec.columns:
            if c.rule != "map":
                continue
            raw = S.raw_table(spark, raw_dir, spec.name).filter(spec.kept())
            parts.append(
                raw.select(F.col(c.source).alias("raw_value"), c.expression(F.col(c.source)).alias("value"))
                .groupBy("raw_value", "value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(spec.name).alias("table_name"), F.lit(c.target).alias("column_name"), "raw_value",
                        "value", (F.col("raw_value").eqNullSafe(F.col("value"))).alias("unchanged"), "rows")
            )
    return reduce(DataFrame.unionByName, parts)
