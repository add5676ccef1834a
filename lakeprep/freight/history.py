"""What happened to members and shipments over time, told by the load dates of their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.freight import gold as G
from lakeprep.freight import silver as S
from lakeprep.freight.silver_tables import SPECS
from lakeprep.freight.warehouse import star_for
from lakeprep.operators.latest import latest_per_key, order_struct

# Dimension: its feed, its member's id and the attributes that later loads overwrite.
OVERWRITTEN = {
    "dim_driver": ("driver", "driver_id", G.DRIVER_ATTRS),
    "dim_client": ("client", "client_id", G.CLIENT_ATTRS),
    "dim_carrier": ("third_party_carrier", "carrier_id", G.CARRIER_ATTRS),
}


def attribute_changes(rows: DataFrame, key: str, attrs: list[str], values: list[str]) -> DataFrame:
    """Each attribute of a member that differs from its state on the member's load date before.

    A member's state on a load date is its latest row of that date. The window runs per member
    over its load dates, which the calendar bounds.
    """
    days = latest_per_key(rows, [key, "load_date"], values)
    before = Window.partitionBy(key).orderBy("load_date")
    state = F.struct(*[F.col(a).cast("string").alias(a) for a in attrs])
    pairs = days.select(key, "load_date", state.alias("new")).withColumn("old", F.lag("new").over(before)).filter("old IS NOT NULL")
    each = F.array(*[F.struct(F.lit(a).alias("column_name"), F.col("old")[a].alias("old_value"), F.col("new")[a].alias("new_value"))
                     for a in attrs])
    return pairs.select(F.col(key).alias("member_id"), F.col("load_date").alias("changed_on"), F.inline(each)) \
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def member_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Old and new value of every driver, client and carrier attribute that a later load changed."""
    return reduce(DataFrame.unionByName, [
        attribute_changes(S.cleaned(spark, raw_dir, feed), key, attrs, SPECS[feed].target_columns)
        .select(F.lit(dim).alias("dimension"), "member_id", "column_name", "changed_on", "old_value", "new_value")
        for dim, (feed, key, attrs) in OVERWRITTEN.items()])


def lifecycle(shipment: DataFrame, tender: DataFrame, dispatch: DataFrame) -> DataFrame:
    """One row per shipment with the dates of its milestones.

    Shipment and dispatch rows are folded in one pass per shipment; the first date of a tender
    joins by its id. Milestones may be missing or in reverse order.
    """
    own = shipment.select(
        "shipment_id", F.col("load_date").alias("created"), F.lit(None).cast("date").alias("dispatched"),
        F.when(F.col("delivery_status") == "In_Transit", F.col("load_date")).alias("in_transit"),
        F.struct(order_struct(SPECS["shipment"].target_columns).alias("o"), "tender_id", "delivery_status", "delivery_date").alias("row"))
    sent = dispatch.select("shipment_id", F.col("load_date").alias("dispatched"))
    each = own.unionByName(sent, allowMissingColumns=True).filter("shipment_id IS NOT NULL").groupBy("shipment_id").agg(
        F.min("created").alias("created_date"), F.min("dispatched").alias("dispatched_date"),
        F.min("in_transit").alias("in_transit_date"), F.max("row").alias("row")).filter("created_date IS NOT NULL")
    tendered = tender.filter("tender_id IS NOT NULL").groupBy("tender_id").agg(F.min("load_date").alias("tendered_date"))
    delivered = F.when(F.col("row.delivery_status") == "Delivered", F.to_date("row.delivery_date"))
    return each.select("*", F.col("row.tender_id").alias("tender_id"), delivered.alias("delivered_date")) \
        .join(tendered, "tender_id", "left").select(
            "shipment_id", "tender_id", F.col("row.delivery_status").alias("delivery_status"), "tendered_date", "created_date",
            "dispatched_date", "in_transit_date", "delivered_date",
            F.datediff("dispatched_date", "tendered_date").alias("days_to_dispatch"),
            F.datediff("delivered_date", "tendered_date").alias("days_to_delivery"))


def shipment_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each shipment's way from tender to dispatch to delivery, with the days it took."""
    return lifecycle(*(S.cleaned(spark, raw_dir, feed) for feed in ("shipment", "tender", "dispatch")))


def fact_lineage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The file and load date of every raw row that a fact row was made of, one row per feed."""
    fact = star_for(spark, raw_dir).fact_shipments.select("shipment_id", "tender_id", "shipment_type")
    landed = ("load_date", "ingestion_timestamp", "source_filename")

    def latest(feed: str, key: str) -> DataFrame:
        """The landing of the latest row per id; of rows alike, the one with the greatest file name."""
        row = F.max(F.struct(order_struct(SPECS[feed].target_columns).alias("o"), F.struct(*landed).alias("at")))
        return S.cleaned(spark, raw_dir, feed).filter(F.col(key).isNotNull()).groupBy(key).agg(row.alias("row")).select(key, "row.at.*")

    chosen = ["driver_id", "truck_id", "trailer_id"]
    dispatch = S.cleaned(spark, raw_dir, "dispatch").groupBy("shipment_id", *chosen).agg(F.max(F.struct(*landed)).alias("at")) \
        .groupBy("shipment_id").agg(F.min(F.struct(*chosen, "at")).alias("row")).select("shipment_id", "row.at.*")
    parts = {
        "shipment": fact.join(latest("shipment", "shipment_id"), "shipment_id"),
        "tender": fact.join(latest("tender", "tender_id"), "tender_id"),
        "dispatch": fact.join(dispatch, "shipment_id"),
        "internal_shipment": fact.filter("shipment_type = 'Internal'").join(
            latest("internal_shipment", "internal_shipment_id").withColumnRenamed("internal_shipment_id", "shipment_id"), "shipment_id"),
        "brokered_shipment": fact.filter("shipment_type = 'Brokered'").join(
            latest("brokered_shipment", "brokered_shipment_id").withColumnRenamed("brokered_shipment_id", "shipment_id"), "shipment_id"),
    }
    return reduce(DataFrame.unionByName, [
        df.select("shipment_id", F.lit(feed).alias("feed"), "source_filename", "load_date", "ingestion_timestamp")
        for feed, df in parts.items()])
