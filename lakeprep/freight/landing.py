"""Landing reports over the raw feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.freight.silver_tables import SILVER_TABLES
from lakeprep.sources.bronze import row_counts
from lakeprep.sources.store import read_raw


def bronze_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, first and last ingestion time of each landed load, per feed and file."""
    return row_counts({s.name: read_raw(spark, raw_dir, s.name) for s in SILVER_TABLES})
