"""How the fleet was used, from the fact and the vehicle versions valid at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.freight import silver as S
from lakeprep.freight.history import shipment_lifecycle
from lakeprep.freight.warehouse import star_for


def _delivered() -> Column:
    """The delivery date of a fact row."""
    return F.to_date(F.col("delivery_date_key").cast("string"), "yyyyMMdd")


def _day_of_each(start: Column, end: Column) -> Column:
    """One row per day from ``start`` to ``end``, none if the order is reversed."""
    return F.explode(F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>")))


def truck_utilization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per truck and month: days known, active, on the road, booked twice, and on the road though not active.

    Trips are cut to the truck's known days before they are counted day by day.
    """
    star = star_for(spark, raw_dir)
    last = reduce(DataFrame.union, [S.raw_table(spark, raw_dir, t).select("load_date") for t in ("vehicle", "trucks", "trailers")]) \
        .agg(F.max("load_date")).first()[0]
    trucks = star.dim_vehicle.filter("is_current AND vehicle_type = 'Truck'").select("vehicle_id")
    versions = star.dim_vehicle.join(trucks, "vehicle_id", "left_semi")
    end = F.least(F.date_sub("expiry_date", 1), F.lit(last))
    known = versions.select("vehicle_id", F.coalesce(F.col("vehicle_status") == "Active", F.lit(False)).alias("active"),
                            _day_of_each(F.col("effective_date"), end).alias("day"))
    since = versions.groupBy("vehicle_id").agg(F.min("effective_date").alias("since"))
    trips = star.fact_shipments.join(versions.select("vehicle_key", "vehicle_id"), "vehicle_key") \
        .join(shipment_lifecycle(spark, raw_dir).select("shipment_id", "dispatched_date"), "shipment_id") \
        .filter(F.col("dispatched_date") <= _delivered()).join(since, "vehicle_id")
    busy = trips.select("vehicle_id", _day_of_each(F.greatest("dispatched_date", "since"), F.least(_delivered(), F.lit(last))).alias("day")) \
        .groupBy("vehicle_id", "day").agg(F.count("*").alias("trips"))
    months = known.join(busy, ["vehicle_id", "day"], "left").groupBy("vehicle_id", F.trunc("day", "month").alias("month")).agg(*[
        F.count_if(c).cast("int").alias(n) for n, c in {
            "known_days": F.lit(True), "active_days": F.col("active"), "busy_days": F.col("trips") >= 1,
            "double_booked_days": F.col("trips") >= 2, "busy_inactive_days": (F.col("trips") >= 1) & ~F.col("active")}.items()])
    used = (F.col("busy_days") - F.col("busy_inactive_days")).cast("double")
    return months.withColumn("utilization", F.when(F.col("active_days") > 0, used / F.col("active_days")))


def overdue_service_dispatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deliveries by own trucks after the service date that their version of the day had, without a service in between."""
    star = star_for(spark, raw_dir)
    vehicle = star.dim_vehicle.select("vehicle_key", "vehicle_id")
    trips = star.fact_shipments.select("shipment_id", "vehicle_key", _delivered().alias("delivery_date")).join(vehicle, "vehicle_key")
    valid = (F.col("effective_date") <= F.col("delivery_date")) & (F.col("expiry_date").isNull() | (F.col("delivery_date") < F.col("expiry_date")))
    late = trips.drop("vehicle_key").join(star.dim_vehicle.drop("vehicle_key"), "vehicle_id").filter(valid) \
        .filter("next_service_date < delivery_date")
    serviced = star.dim_vehicle_service.join(vehicle, "vehicle_key") \
        .select(F.col("vehicle_id").alias("serviced"), F.to_date("service_date").alias("day")).distinct()
    between = (F.col("vehicle_id") == F.col("serviced")) & F.col("day").between(F.col("next_service_date"), F.col("delivery_date"))
    return late.join(serviced, between, "left_anti").select(
        "shipment_id", "vehicle_id", "delivery_date", "vehicle_status", "next_service_date",
        F.datediff("delivery_date", "next_service_date").alias("days_overdue"))
