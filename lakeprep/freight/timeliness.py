"""How late feeds land, and which shipments changed driver or truck after dispatch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.freight.silver_tables import SPECS
from lakeprep.functions.cleaning import parse_date
from lakeprep.operators.conform import conform
from lakeprep.sources.store import read_raw

# The feeds whose rows carry the date of their own event.
BUSINESS_DATES = {"service_event": "service_date", "shipment": "delivery_date"}


def load_latency(raw: DataFrame, feed: str) -> DataFrame:
    """Per load date: days from the batch day, and from each row's business date, to landing.

    Lines sent twice and days landed twice count once, at their first landing.
    """
    spec = SPECS[feed]
    same = [*spec.source_columns, "source_filename", "load_date"]
    rows = raw.filter(spec.kept()).groupBy(*same).agg(F.to_date(F.min("ingestion_timestamp")).alias("landed"))
    event = parse_date(BUSINESS_DATES[feed]) if feed in BUSINESS_DATES else F.lit(None).cast("date")
    delay = F.datediff("landed", event)
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.datediff("landed", "load_date")).alias("max_file_delay_days"),
        F.count(delay).alias("dated_rows"), F.avg(delay).alias("avg_delay_days"), F.max(delay).alias("max_delay_days"),
    ).select(F.lit(feed).alias("feed"), "*")


def silver_load_latency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``load_latency`` of all feeds."""
    return reduce(DataFrame.unionByName, [load_latency(read_raw(spark, raw_dir, f), f) for f in SPECS])


def dispatch_swaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each change of driver or truck of a shipment after its first assignment, in order.

    An assignment is a distinct pair of driver and truck, placed at its first row, so a
    repeated row or a return to an earlier pair is no swap.
    """
    rows = conform(read_raw(spark, raw_dir, "dispatch"), SPECS["dispatch"], keep=("load_date", "ingestion_timestamp"))
    pairs = rows.filter("shipment_id IS NOT NULL").groupBy("shipment_id", "driver_id", "truck_id") \
        .agg(F.min(F.struct("load_date", "ingestion_timestamp")).alias("at"))
    order = Window.partitionBy("shipment_id").orderBy("at", F.asc_nulls_first("driver_id"), F.asc_nulls_first("truck_id"))
    swaps = pairs.select(
        "shipment_id", (F.row_number().over(order) - 1).alias("swap_number"), F.col("at.load_date").alias("swapped_on"),
        F.lag("driver_id").over(order).alias("from_driver_id"), F.col("driver_id").alias("to_driver_id"),
        F.lag("truck_id").over(order).alias("from_truck_id"), F.col("truck_id").alias("to_truck_id"))
    driver_stays = F.col("from_driver_id").eqNullSafe(F.col("to_driver_id"))
    truck_stays = F.col("from_truck_id").eqNullSafe(F.col("to_truck_id"))
    return swaps.filter("swap_number > 0").withColumn(
        "changed", F.when(driver_stays, "truck").when(truck_stays, "driver").otherwise("both"))
