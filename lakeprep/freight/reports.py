"""Business reports over the freight star and the Silver tables.

Each report is a ``(spark, raw_dir)`` job returning a DataFrame; the ``*_from``
functions hold the logic and take the tables they need, so they also run over a
star read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.freight import silver as S
from lakeprep.freight.gold import Star, _values
from lakeprep.freight.warehouse import star_for
from lakeprep.operators.latest import latest_per_key, lowest_per_key

# Point in time of the fleet snapshot report.
FLEET_AS_OF = dt.date(2025, 7, 1)
# Temperature requirements that need a refrigerated trailer.
COLD_CHAIN = ("Frozen", "Deep Frozen", "Controlled Cool")
# Number of clients in the weight ranking.
TOP_CLIENTS = 10


def _key_date(c: str) -> F.Column:
    key = F.col(c)
    return F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100)


def client_monthly_volume_from(star: Star) -> DataFrame:
    fact = star.fact_shipments.join(star.dim_client.select("client_key", "client_id"), "client_key")
    return fact.groupBy("client_id", F.trunc(_key_date("delivery_date_key"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("weight_lbs").cast("decimal(20,2)").alias("total_weight_lbs"),
        F.sum("distance_miles").cast("decimal(20,2)").alias("total_distance_miles"),
    )


def client_monthly_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments, weight and distance per client and delivery month."""
    return client_monthly_volume_from(star_for(spark, raw_dir))


def carrier_margin_report_from(star: Star) -> DataFrame:
    fact = star.fact_shipments.filter(F.col("shipment_type") == "Brokered").join(
        star.dim_carrier.select("carrier_key", "carrier_id"), "carrier_key"
    )
    out = fact.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("rate_usd").cast("decimal(20,2)").alias("total_rate_usd"),
        F.sum("profit_margin_usd").cast("decimal(20,2)").alias("total_margin_usd"),
        F.count_if(F.col("profit_margin_usd") < 0).cast("long").alias("negative_margin_shipments"),
    )
    ratio = F.when(F.col("total_rate_usd") != 0, F.col("total_margin_usd").cast("double")
                   / F.col("total_rate_usd").cast("double"))
    return out.withColumn("margin_ratio", ratio)


def carrier_margin_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Brokered loads, revenue, margin and loss-making loads per carrier."""
    return carrier_margin_report_from(star_for(spark, raw_dir))


def latest_tenders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return latest_per_key(S.cleaned(spark, raw_dir, "tender"), ["tender_id"], _values("tender"))


def on_time_delivery_from(star: Star, tenders: DataFrame) -> DataFrame:
    expected = tenders.filter(F.col("expected_delivery_date").isNotNull()).select(
        "tender_id", F.to_date("expected_delivery_date").alias("expected")
    )
    fact = (
        star.fact_shipments.filter(F.col("delivery_status") == "Delivered")
        .join(expected, "tender_id")
        .join(star.dim_client.select("client_key", "client_id"), "client_key")
    )
    out = fact.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(_key_date("delivery_date_key") <= F.col("expected")).cast("long").alias("on_time"),
    )
    return out.withColumn("on_time_rate", F.col("on_time") / F.col("delivered"))


def on_time_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of delivered shipments that arrived by the tender's expected date, per client."""
    return on_time_delivery_from(star_for(spark, raw_dir), latest_tenders(spark, raw_dir))


def lane_volume_from(star: Star) -> DataFrame:
    loc = star.dim_location.select("location_key", F.upper("city").alias("city"), F.upper("state").alias("state"))
    pick = loc.select(F.col("location_key").alias("pickup_location_key"), F.col("city").alias("pickup_city"),
                      F.col("state").alias("pickup_state"))
    drop = loc.select(F.col("location_key").alias("delivery_location_key"), F.col("city").alias("delivery_city"),
                      F.col("state").alias("delivery_state"))
    lanes = ["pickup_city", "pickup_state", "delivery_city", "delivery_state"]
    fact = star.fact_shipments.join(pick, "pickup_location_key").join(drop, "delivery_location_key")
    for c in lanes:
        fact = fact.filter(F.col(c).isNotNull())
    return fact.groupBy(*lanes).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(F.col("distance_miles").cast("double")).alias("avg_distance_miles"),
    )


def lane_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments and mean distance per lane (pickup city/state to delivery city/state)."""
    return lane_volume_from(star_for(spark, raw_dir))


def fuel_cost_per_mile_from(star: Star) -> DataFrame:
    fact = star.fact_shipments.filter(
        (F.col("shipment_type") == "Internal") & F.col("fuel_cost_usd").isNotNull() & (F.col("distance_miles") > 0)
    )
    out = fact.groupBy(F.trunc(_key_date("delivery_date_key"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("fuel_cost_usd").cast("decimal(20,2)").alias("total_fuel_usd"),
        F.sum("distance_miles").cast("decimal(20,2)").alias("total_miles"),
    )
    return out.withColumn("cost_per_mile", F.col("total_fuel_usd").cast("double") / F.col("total_miles").cast("double"))


def fuel_cost_per_mile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Own-fleet fuel cost per mile by delivery month."""
    return fuel_cost_per_mile_from(star_for(spark, raw_dir))


def driver_dispatch_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dispatch rows, distinct shipments and distinct trucks per driver."""
    d = S.silver_frame(spark, raw_dir, "dispatch")
    return d.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("dispatch_rows"),
        F.countDistinct("shipment_id").alias("shipments"),
        F.countDistinct("truck_id").alias("trucks"),
    )


def refrigeration_mismatch_from(star: Star, clean_dispatch: DataFrame) -> DataFrame:
    chosen = lowest_per_key(clean_dispatch, ["shipment_id"], ["driver_id", "truck_id", "trailer_id"])
    cold = star.fact_shipments.filter(
        (F.col("shipment_type") == "Internal") & F.col("temp_requirements").isin(*COLD_CHAIN)
    ).select("shipment_id", "temp_requirements")
    current = star.dim_vehicle.filter("is_current").select(F.col("vehicle_id").alias("trailer_id"),
                                                            "has_refrigeration")
    joined = cold.join(chosen.select("shipment_id", "trailer_id"), "shipment_id", "left").join(
        current, "trailer_id", "left"
    )
    return joined.filter(~F.coalesce(F.col("has_refrigeration"), F.lit(False))).select(
        "shipment_id", "temp_requirements", "trailer_id"
    )


def refrigeration_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cold-chain own-fleet shipments dispatched without a refrigerated trailer."""
    return refrigeration_mismatch_from(star_for(spark, raw_dir), S.cleaned(spark, raw_dir, "dispatch"))


def expired_license_dispatch_from(star: Star) -> DataFrame:
    fact = star.fact_shipments.filter(F.col("driver_key").isNotNull()).join(
        star.dim_driver.select("driver_key", "driver_id", "license_expiry_date"), "driver_key"
    )
    delivered = _key_date("delivery_date_key")
    return fact.filter(F.col("license_expiry_date").isNotNull() & (F.col("license_expiry_date") < delivered)).select(
        "shipment_id", "driver_id", "license_expiry_date", delivered.alias("delivery_date")
    )


def expired_license_dispatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments delivered after their resolved driver's licence expired."""
    return expired_license_dispatch_from(star_for(spark, raw_dir))


def non_compliant_carrier_loads_from(star: Star) -> DataFrame:
    carriers = star.dim_carrier.filter(F.col("compliance_status") == "Non-Compliant").select(
        "carrier_key", "carrier_id", "carrier_name"
    )
    return star.fact_shipments.join(carriers, "carrier_key").groupBy("carrier_id", "carrier_name").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("rate_usd").cast("decimal(20,2)").alias("total_rate_usd"),
    )


def non_compliant_carrier_loads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Brokered volume placed with Non-Compliant carriers."""
    return non_compliant_carrier_loads_from(star_for(spark, raw_dir))


def non_compliant_driver_dispatch_from(star: Star) -> DataFrame:
    drivers = star.dim_driver.filter(F.col("hos_status") == "Non-Compliant").select("driver_key", "driver_id")
    return star.fact_shipments.join(drivers, "driver_key").select("shipment_id", "driver_id", "delivery_date_key")


def non_compliant_driver_dispatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments resolved to drivers whose hours-of-service status is Non-Compliant."""
    return non_compliant_driver_dispatch_from(star_for(spark, raw_dir))


def top_clients_by_weight_from(star: Star, k: int = TOP_CLIENTS) -> DataFrame:
    totals = (
        star.fact_shipments.join(star.dim_client.select("client_key", "client_id"), "client_key")
        .groupBy("client_id")
        .agg(F.sum("weight_lbs").cast("decimal(20,2)").alias("total_weight_lbs"))
        .filter(F.col("total_weight_lbs").isNotNull())
    )
    # orderBy + limit plans as a per-partition top-k followed by a merge of k rows per partition.
    top = totals.orderBy(F.col("total_weight_lbs").desc(), F.col("client_id").asc()).limit(k)
    names = star.dim_client.select("client_id", "company_name")
    ranked = top.join(names, "client_id", "left")
    w = Window.orderBy(F.col("total_weight_lbs").desc(), F.col("client_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "client_id", "company_name",
                         "total_weight_lbs")


def top_clients_by_weight(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten clients with the largest shipped weight."""
    return top_clients_by_weight_from(star_for(spark, raw_dir))


def shipment_type_classification(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether each shipment is internal, brokered, both or neither."""
    ship = S.silver_frame(spark, raw_dir, "shipment").select("shipment_id").filter(
        F.col("shipment_id").isNotNull()).distinct()
    internal = S.silver_frame(spark, raw_dir, "internal_shipment").select(
        F.col("internal_shipment_id").alias("shipment_id")).distinct().withColumn("in_internal", F.lit(True))
    brokered = S.silver_frame(spark, raw_dir, "brokered_shipment").select(
        F.col("brokered_shipment_id").alias("shipment_id")).distinct().withColumn("in_brokered", F.lit(True))
    out = ship.join(internal, "shipment_id", "left").join(brokered, "shipment_id", "left").select(
        "shipment_id",
        F.coalesce("in_internal", F.lit(False)).alias("in_internal"),
        F.coalesce("in_brokered", F.lit(False)).alias("in_brokered"),
    )
    return out.withColumn(
        "shipment_type",
        F.when(F.col("in_internal") & F.col("in_brokered"), "Both")
        .when(F.col("in_internal"), "Internal")
        .when(F.col("in_brokered"), "Brokered")
        .otherwise("Neither"),
    )


def tenders_without_shipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tenders no shipment names, with the client of their latest row."""
    named = S.silver_frame(spark, raw_dir, "shipment").select("tender_id").filter(F.col("tender_id").isNotNull())
    return latest_tenders(spark, raw_dir).select("tender_id", "client_id").join(named, "tender_id", "left_anti")


def vehicle_state_as_of_from(dim_vehicle: DataFrame, as_of: dt.date = FLEET_AS_OF) -> DataFrame:
    day = F.lit(as_of)
    valid = (F.col("effective_date") <= day) & (F.col("expiry_date").isNull() | (F.col("expiry_date") > day))
    return dim_vehicle.filter(valid).select(
        "vehicle_key", "vehicle_id", "vehicle_type", "vehicle_status", "current_mileage_k", "has_refrigeration"
    )


def vehicle_state_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each vehicle's dimension version valid on the snapshot date."""
    return vehicle_state_as_of_from(star_for(spark, raw_dir).dim_vehicle)


def vehicle_status_transitions_from(dim_vehicle: DataFrame) -> DataFrame:
    w = Window.partitionBy("vehicle_id").orderBy("effective_date")
    pairs = dim_vehicle.select(
        "vehicle_id", "effective_date", F.lag("vehicle_status").over(w).alias("from_status"),
        F.col("vehicle_status").alias("to_status"), F.lag("effective_date").over(w).alias("prev_date"),
    ).filter(F.col("prev_date").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return pairs.groupBy("from_status", "to_status", F.trunc("effective_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def vehicle_status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vehicle status changes by previous and new status and month, from the Type 2 history."""
    return vehicle_status_transitions_from(star_for(spark, raw_dir).dim_vehicle)


def fleet_service_cost_from(star: Star) -> DataFrame:
    joined = star.dim_vehicle_service.join(star.dim_vehicle.select("vehicle_key", "vehicle_id"), "vehicle_key")
    return joined.groupBy("vehicle_id", "service_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("mechanic_cost_usd").cast("decimal(20,2)").alias("total_cost_usd"),
    )


def fleet_service_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Workshop events and mechanic cost per vehicle and service type."""
    return fleet_service_cost_from(star_for(spark, raw_dir))


def service_history_from(star: Star) -> DataFrame:
    with_id = star.dim_vehicle_service.join(star.dim_vehicle.select("vehicle_key", "vehicle_id"), "vehicle_key")
    busiest = (
        with_id.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("vehicle_id").asc()).limit(1).select("vehicle_id")
    )
    return with_id.join(busiest, "vehicle_id", "left_semi").select(
        "vehicle_id", "service_key", "vehicle_key", "service_event_id", "service_date", "service_type",
        "event_description", "outcome", "mechanic_cost_usd",
    )


def service_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full service history of the most-serviced vehicle."""
    return service_history_from(star_for(spark, raw_dir))


def service_summary_from(star: Star) -> DataFrame:
    current = star.dim_vehicle.filter("is_current").select("vehicle_id", "last_service_date", "next_service_date")
    events = (
        star.dim_vehicle_service.join(star.dim_vehicle.select("vehicle_key", "vehicle_id"), "vehicle_key")
        .groupBy("vehicle_id")
        .agg(F.max(F.to_date("service_date")).alias("last_event"), F.count(F.lit(1)).alias("service_events"))
    )
    return current.join(events, "vehicle_id", "left").select(
        "vehicle_id",
        F.greatest("last_service_date", "last_event").alias("last_service_date"),
        "next_service_date",
        F.coalesce("service_events", F.lit(0)).cast("long").alias("service_events"),
    )


def service_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Last and next service date per vehicle, from the register and workshop events."""
    return service_summary_from(star_for(spark, raw_dir))


def service_vehicle_version_from(star: Star) -> DataFrame:
    """Each service event with the vehicle version valid on its service date."""
    from lakeprep.operators.interval import interval_join

    events = star.dim_vehicle_service.join(
        star.dim_vehicle.select(F.col("vehicle_key"), "vehicle_id"), "vehicle_key"
    ).select("service_event_id", "vehicle_id", "service_date", F.col("vehicle_key").alias("current_vehicle_key"))
    versions = star.dim_vehicle.select(
        "vehicle_id", F.col("vehicle_key").alias("version_key"), F.col("vehicle_status").alias("status_at_service"),
        "effective_date", "expiry_date",
    )
    joined = interval_join(events, versions, "vehicle_id", "service_date", "effective_date", "expiry_date")
    return joined.select("service_event_id", "vehicle_id", "service_date", "version_key", "status_at_service",
                         "current_vehicle_key")


def service_vehicle_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Service events matched to the vehicle version in force when the work was done."""
    return service_vehicle_version_from(star_for(spark, raw_dir))


def merge_subtypes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each vehicle's current merged register, truck and trailer attributes (the other subtype NULL)."""
    return star_for(spark, raw_dir).dim_vehicle.filter("is_current").drop("expiry_date", "is_current")


def resolve_dispatch_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per fact shipment, the dispatch row chosen (lowest driver, truck, trailer) and its resolved keys."""
    star = star_for(spark, raw_dir)
    chosen = lowest_per_key(S.cleaned(spark, raw_dir, "dispatch"), ["shipment_id"],
                            ["driver_id", "truck_id", "trailer_id"])
    return star.fact_shipments.select("shipment_id", "driver_key", "vehicle_key").join(
        chosen, "shipment_id", "left"
    ).select("shipment_id", "driver_id", "truck_id", "trailer_id", "driver_key", "vehicle_key")
