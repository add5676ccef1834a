"""Silver-to-Gold: the freight star schema.

Every dimension is rebuilt from the cleaned change feeds (Silver rules applied,
landing columns kept), which makes a reload idempotent: keys follow the order in
which members first appeared, so applying loads day by day yields the same keys.

Dimensions
    ``dim_date``             static calendar
    ``dim_driver``, ``dim_client``, ``dim_carrier``   Type 1, latest attributes
    ``dim_vehicle``          Type 2 over vehicles merged with truck/trailer attributes
    ``dim_vehicle_service``  one row per workshop event, on the vehicle's current version
    ``dim_location``         insert-only set of pickup and delivery addresses
Fact
    ``fact_shipments``       one row per shipment, seven dimension keys, rejects aside
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.cleaning import date_key
from lakeprep.freight import silver as S
from lakeprep.freight.silver_tables import SPECS
from lakeprep.operators.keys import dealt_by, surrogate_key
from lakeprep.operators.latest import latest_per_key, lowest_per_key
from lakeprep.operators.scd import scd1_merge, scd2_versions, unknown_member
from lakeprep.sources.tables import run_each, write_and_read

# Default run clock of the fact load when none is given.
DEFAULT_LOAD_TS = dt.datetime(2026, 2, 15, 0, 0, 0)
# Calendar covered by dim_date.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# A trailing ", City, ST 12345" on an address (spaces allowed around the commas).
ADDRESS_TAIL = r" *, *([^,]*?) *, *([A-Za-z]{2}) ([0-9]{5})\z"

FEEDS = (
    "vehicle", "trucks", "trailers", "service_event", "driver", "client", "third_party_carrier",
    "tender", "shipment", "internal_shipment", "brokered_shipment", "dispatch",
)


def cleaned_feeds(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Lazy cleaned rows of every feed, with ``load_date`` and ``ingestion_timestamp``."""
    return {name: S.cleaned(spark, raw_dir, name) for name in FEEDS}


def _values(name: str) -> list[str]:
    return SPECS[name].target_columns


def _scd1(clean: DataFrame, feed: str, key: str, surrogate: str, attrs: list[str],
          existing: DataFrame | None = None) -> DataFrame:
    snap = latest_per_key(clean, [key], _values(feed), first=["load_date"])
    snap = snap.withColumnRenamed("first_load_date", "effective_date")
    return scd1_merge(existing, snap, key, surrogate, attrs)


DRIVER_ATTRS = ["first_name", "last_name", "license_number", "license_expiry_date", "hos_status",
                "availability", "city", "state"]
CLIENT_ATTRS = ["company_name", "point_of_contact", "billing_address"]
CARRIER_ATTRS = ["carrier_name", "point_of_contact", "compliance_status"]
VEHICLE_ATTRS = ["vehicle_type", "vehicle_status", "registration_number", "engine_type", "current_mileage_k",
                 "trailer_type", "has_refrigeration", "capacity_lbs", "last_service_date", "next_service_date"]


def build_dim_driver(clean_driver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return _scd1(clean_driver, "driver", "driver_id", "driver_key", DRIVER_ATTRS, existing)


def build_dim_client(clean_client: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return _scd1(clean_client, "client", "client_id", "client_key", CLIENT_ATTRS, existing)


def build_dim_carrier(clean_carrier: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return _scd1(clean_carrier, "third_party_carrier", "carrier_id", "carrier_key", CARRIER_ATTRS, existing)


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar rows from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        F.date_format("full_date", "EEEE").alias("weekday_name"),
        (F.weekday("full_date") >= 5).alias("is_weekend"),
    )


def first_seen_addresses(clean_shipment: DataFrame) -> DataFrame:
    """Distinct non-empty pickup and delivery points with the first load date they were seen."""
    points = clean_shipment.select(
        F.explode(F.array(F.col("pickup_point"), F.col("delivery_point"))).alias("full_address"), "load_date"
    ).filter(F.col("full_address").isNotNull() & (F.col("full_address") != ""))
    return points.groupBy("full_address").agg(F.min("load_date").alias("first_load_date"))


def location_rows(keyed: DataFrame) -> DataFrame:
    """The location dimension of keyed addresses, parsed into city, state and ZIP (all NULL unless
    the address ends in ``, City, ST 12345``)."""
    a = F.col("full_address")
    matched = a.rlike(ADDRESS_TAIL) & (F.trim(F.regexp_extract(a, ADDRESS_TAIL, 1)) != "")
    return keyed.select(
        "location_key",
        "full_address",
        F.when(matched, F.trim(F.regexp_extract(a, ADDRESS_TAIL, 1))).alias("city"),
        F.when(matched, F.regexp_extract(a, ADDRESS_TAIL, 2)).alias("state"),
        F.when(matched, F.regexp_extract(a, ADDRESS_TAIL, 3)).alias("zip_code"),
    )


def build_dim_location(clean_shipment: DataFrame) -> DataFrame:
    """Insert-only location dimension; keys follow (first load date, address)."""
    return location_rows(surrogate_key(first_seen_addresses(clean_shipment), ["first_load_date", "full_address"], "location_key"))


def vehicle_states(clean_vehicle: DataFrame, clean_trucks: DataFrame, clean_trailers: DataFrame) -> DataFrame:
    """Full merged state of each vehicle on each day any of its three feeds changed.

    Per source, the latest row of each ``(vehicle_id, load_date)`` is taken first,
    so the per-vehicle window below spans at most one row per day.
    """
    def per_day(df: DataFrame, feed: str, attrs: dict[str, F.Column]) -> DataFrame:
        ids = df.filter(F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != ""))
        day = latest_per_key(ids, ["vehicle_id", "load_date"], _values(feed))
        return day.select("vehicle_id", "load_date", F.struct(*[e.alias(n) for n, e in attrs.items()]).alias(feed))

    v = per_day(clean_vehicle, "vehicle", {
        "vehicle_type": F.col("vehicle_type"), "vehicle_status": F.col("vehicle_status"),
        "registration_number": F.col("registration_number"),
        "last_service_date": F.to_date("last_service_date"), "next_service_date": F.to_date("next_service_date"),
    })
    t = per_day(clean_trucks, "trucks", {"engine_type": F.col("engine_type"),
                                         "current_mileage_k": F.col("current_mileage_k")})
    r = per_day(clean_trailers, "trailers", {"trailer_type": F.col("trailer_type"),
                                             "has_refrigeration": F.col("has_refrigeration"),
                                             "capacity_lbs": F.col("capacity_lbs")})
    none = {name: F.lit(None).cast(df.schema[name].dataType).alias(name)
            for df, name in ((v, "vehicle"), (t, "trucks"), (r, "trailers"))}
    parts = [
        v.select("vehicle_id", "load_date", "vehicle", none["trucks"], none["trailers"]),
        t.select("vehicle_id", "load_date", none["vehicle"], "trucks", none["trailers"]),
        r.select("vehicle_id", "load_date", none["vehicle"], none["trucks"], "trailers"),
    ]
    days = (
        parts[0].unionByName(parts[1]).unionByName(parts[2])
        .groupBy("vehicle_id", "load_date")
        .agg(F.max("vehicle").alias("vehicle"), F.max("trucks").alias("trucks"), F.max("trailers").alias("trailers"))
    )
    upto = Window.partitionBy("vehicle_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.select(
        "vehicle_id",
        "load_date",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("vehicle", "trucks", "trailers")],
    ).filter(F.col("vehicle").isNotNull())
    return filled.select(
        "vehicle_id",
        "load_date",
        "vehicle.vehicle_type", "vehicle.vehicle_status", "vehicle.registration_number",
        "trucks.engine_type", "trucks.current_mileage_k",
        "trailers.trailer_type", "trailers.has_refrigeration", "trailers.capacity_lbs",
        "vehicle.last_service_date", "vehicle.next_service_date",
    )


def build_dim_vehicle(clean_vehicle: DataFrame, clean_trucks: DataFrame, clean_trailers: DataFrame) -> DataFrame:
    """Type 2 vehicle dimension; ``vehicle_key`` follows ``(effective_date, vehicle_id)``."""
    states = vehicle_states(clean_vehicle, clean_trucks, clean_trailers)
    versions = scd2_versions(states, "vehicle_id", "load_date", VEHICLE_ATTRS)
    keyed = surrogate_key(versions, ["effective_date", "vehicle_id"], "vehicle_key")
    return keyed.select(*build_dim_vehicle_columns())


def build_dim_vehicle_columns() -> list[str]:
    return ["vehicle_key", "vehicle_id", *VEHICLE_ATTRS, "effective_date", "expiry_date", "is_current"]


SERVICE_COLUMNS = ["service_key", "vehicle_key", "service_event_id", "service_date", "service_type", "event_description",
                   "outcome", "mechanic_cost_usd"]


def build_dim_vehicle_service(clean_service: DataFrame, dim_vehicle: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Service dimension, still without ``service_key``, and its rejects (events whose vehicle is not in ``dim_vehicle``)."""
    latest = latest_per_key(clean_service, ["service_event_id"], _values("service_event"))
    current = dim_vehicle.filter("is_current").select("vehicle_id", "vehicle_key")
    joined = latest.join(current, "vehicle_id", "left").checkpoint()  # both results are parts of it
    rejects = joined.filter(F.col("vehicle_key").isNull()).select(
        "service_event_id", "vehicle_id", F.lit("no_vehicle").alias("reason")
    )
    found = joined.filter(F.col("vehicle_key").isNotNull())
    return found.select(*SERVICE_COLUMNS[1:]), rejects


@dataclass
class Star:
    dim_date: DataFrame
    dim_driver: DataFrame
    dim_vehicle: DataFrame
    dim_vehicle_service: DataFrame
    dim_client: DataFrame
    dim_carrier: DataFrame
    dim_location: DataFrame
    fact_shipments: DataFrame
    fact_rejects: DataFrame
    service_rejects: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date, "dim_driver": self.dim_driver, "dim_vehicle": self.dim_vehicle,
            "dim_vehicle_service": self.dim_vehicle_service, "dim_client": self.dim_client,
            "dim_carrier": self.dim_carrier, "dim_location": self.dim_location,
            "fact_shipments": self.fact_shipments,
        }


FACT_COLUMNS = [
    "shipment_key", "driver_key", "vehicle_key", "client_key", "carrier_key", "pickup_location_key",
    "delivery_location_key", "delivery_date_key", "shipment_id", "tender_id", "shipment_type", "delivery_status",
    "temp_requirements", "distance_miles", "weight_lbs", "fuel_cost_usd", "rate_usd", "profit_margin_usd",
    "etl_load_timestamp",
]


def resolve_shipments(feeds: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Every shipment's keys and measures, with the reason if the fact cannot hold it.

    All big inputs are first reduced to one row per key, see :func:`resolve_current`.
    """
    latest = {feed: latest_per_key(feeds[feed], [key], _values(feed)) for feed, key in (
        ("shipment", "shipment_id"), ("internal_shipment", "internal_shipment_id"), ("brokered_shipment", "brokered_shipment_id"),
        ("tender", "tender_id"))}
    dispatch = lowest_per_key(feeds["dispatch"], ["shipment_id"], ["driver_id", "truck_id", "trailer_id"])
    return resolve_current(latest | {"dispatch": dispatch}, dims)


def resolve_current(current: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`resolve_shipments` of feeds that have one row per key already.

    Each key is looked up with narrow rows of ids, which then come back to their shipment, so whole
    shipment rows stay where they are however large the dimensions grow. Dimension sides are left
    to adaptive execution, which broadcasts them only when their measured size is small. Joins that
    sort whole shipment rows or addresses keep all of their partitions, so that a task can sort its
    share in memory.
    """
    ship, internal = current["shipment"].select(*_values("shipment")), current["internal_shipment"]
    brokered = current["brokered_shipment"].join(dims["dim_carrier"].select("carrier_id", "carrier_key"), "carrier_id", "left")
    subtypes = (
        internal.select(F.col("internal_shipment_id").alias("shipment_id"), F.lit(True).alias("is_internal"),
                        F.lit(None).cast("boolean").alias("is_brokered"), "fuel_cost_usd",
                        F.lit(None).cast("decimal(10,2)").alias("rate_usd"),
                        F.lit(None).cast("decimal(10,2)").alias("profit_margin_usd"),
                        F.lit(None).cast("long").alias("carrier_key"))
        .unionByName(
            brokered.select(F.col("brokered_shipment_id").alias("shipment_id"),
                            F.lit(None).cast("boolean").alias("is_internal"), F.lit(True).alias("is_brokered"),
                            F.lit(None).cast("decimal(10,2)").alias("fuel_cost_usd"), "rate_usd",
                            "profit_margin_usd", "carrier_key"))
        .groupBy("shipment_id")
        .agg(*[F.max(c).alias(c) for c in ("is_internal", "is_brokered", "fuel_cost_usd", "rate_usd",
                                            "profit_margin_usd", "carrier_key")])
    )

    tender = current["tender"].select("tender_id", "client_id", "weight_lbs")
    tender = tender.join(dims["dim_client"].select("client_id", "client_key"), "client_id", "left").drop("client_id")
    ordered = dealt_by(ship.select("shipment_id", "tender_id").join(tender, "tender_id").drop("tender_id"), ["shipment_id"])

    vehicle = dims["dim_vehicle"].filter("is_current").select(F.col("vehicle_id").alias("truck_id"), "vehicle_key")
    dispatch = (
        current["dispatch"]
        .join(dims["dim_driver"].select("driver_id", "driver_key"), "driver_id", "left").join(vehicle, "truck_id", "left")
        .select("shipment_id", "driver_key", "vehicle_key")
    )

    ends = F.array(*[F.struct(F.lit(p == "pickup").alias("is_pickup"), F.col(f"{p}_point").alias("full_address")) for p in ("pickup", "delivery")])
    places = (
        dealt_by(ship.select("shipment_id", F.inline(ends)), ["full_address"])
        .join(dims["dim_location"].select("full_address", "location_key"), "full_address")
        .groupBy("shipment_id").agg(F.max(F.when(F.col("is_pickup"), F.col("location_key"))).alias("pickup_location_key"),
                                    F.max(F.when(~F.col("is_pickup"), F.col("location_key"))).alias("delivery_location_key"))
    )
    out = reduce(lambda rows, found: rows.join(found, "shipment_id", "left"), [subtypes, dispatch, ordered, places],
                 ship.drop("pickup_point", "delivery_point"))
    internal_flag = F.coalesce(F.col("is_internal"), F.lit(False))
    brokered_flag = F.coalesce(F.col("is_brokered"), F.lit(False))
    return out.select(
        "*",
        F.when(internal_flag & ~brokered_flag, "Internal").when(brokered_flag & ~internal_flag, "Brokered")
        .alias("shipment_type"),
        F.when(internal_flag & brokered_flag, "both_types")
        .when(~internal_flag & ~brokered_flag, "no_type")
        .when(F.col("client_key").isNull(), "no_client")
        .when(F.col("pickup_location_key").isNull(), "no_pickup_location")
        .when(F.col("delivery_location_key").isNull(), "no_delivery_location")
        .when(F.col("delivery_date").isNull(), "no_delivery_date")
        .alias("reject_reason"),
        date_key("delivery_date").alias("delivery_date_key"),
    )


def rejected_shipments(resolved: DataFrame) -> DataFrame:
    """The shipments of :func:`resolve_shipments` that the fact cannot hold, with the reason."""
    return resolved.filter(F.col("reject_reason").isNotNull()).select("shipment_id", F.col("reject_reason").alias("reason"))


def accepted_shipments(resolved: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The fact rows of :func:`resolve_shipments`, still without ``shipment_key``."""
    return resolved.filter(F.col("reject_reason").isNull()) \
        .withColumn("etl_load_timestamp", F.lit(load_ts).cast("timestamp_ntz")).select(*FACT_COLUMNS[1:])


def apply_unknown_members(star: Star) -> tuple[Star, DataFrame]:
    """Add ``-1`` N/A members and map NULL driver, vehicle and carrier keys of the fact to them.

    Returns the changed star and ``(key_column, dimension, unknown_rows)``.
    """
    fact = star.fact_shipments
    counts = fact.agg(
        *[F.count_if(F.col(k).isNull()).alias(k) for k in ("driver_key", "vehicle_key", "carrier_key")]
    )
    report = counts.select(
        F.inline(F.array(
            F.struct(F.lit("driver_key").alias("key_column"), F.lit("dim_driver").alias("dimension"),
                     F.col("driver_key").cast("long").alias("unknown_rows")),
            F.struct(F.lit("vehicle_key").alias("key_column"), F.lit("dim_vehicle").alias("dimension"),
                     F.col("vehicle_key").cast("long").alias("unknown_rows")),
            F.struct(F.lit("carrier_key").alias("key_column"), F.lit("dim_carrier").alias("dimension"),
                     F.col("carrier_key").cast("long").alias("unknown_rows")),
        ))
    )
    mapped = fact.select(*[
        F.coalesce(F.col(c), F.lit(-1).cast("long")).alias(c) if c in ("driver_key", "vehicle_key", "carrier_key")
        else F.col(c) for c in fact.columns
    ])
    changed = Star(
        star.dim_date,
        unknown_member(star.dim_driver, "driver_key", "driver_id"),
        unknown_member(star.dim_vehicle, "vehicle_key"),
        star.dim_vehicle_service,
        unknown_member(star.dim_client, "client_key", "client_id"),
        unknown_member(star.dim_carrier, "carrier_key", "carrier_id"),
        unknown_member(star.dim_location, "location_key"),
        mapped,
        star.fact_rejects,
        star.service_rejects,
    )
    return changed, report


# ----------------------------------------------------------------------------- Writing the star

GOLD_ORDER = ("dim_date", "dim_driver", "dim_vehicle", "dim_vehicle_service", "dim_client", "dim_carrier",
              "dim_location", "fact_shipments")

_SCD = "effective_date date, expiry_date date, is_current boolean"
# Declared columns of the eight Gold tables.
GOLD_SCHEMAS = {
    "dim_date": "date_key int, full_date date, day int, month int, month_name string, quarter int, year int, "
                "weekday_name string, is_weekend boolean",
    "dim_driver": "driver_key bigint, driver_id int, first_name string, last_name string, license_number string, "
                  "license_expiry_date date, hos_status string, availability string, city string, state string, "
                  + _SCD,
    "dim_vehicle": "vehicle_key bigint, vehicle_id string, vehicle_type string, vehicle_status string, "
                   "registration_number string, engine_type string, current_mileage_k int, trailer_type string, "
                   "has_refrigeration boolean, capacity_lbs decimal(10,2), last_service_date date, "
                   "next_service_date date, " + _SCD,
    "dim_vehicle_service": "service_key bigint, vehicle_key bigint, service_event_id int, "
                           "service_date timestamp_ntz, service_type string, event_description string, "
                           "outcome string, mechanic_cost_usd decimal(10,2)",
    "dim_client": "client_key bigint, client_id int, company_name string, point_of_contact string, "
                  "billing_address string, " + _SCD,
    "dim_carrier": "carrier_key bigint, carrier_id int, carrier_name string, point_of_contact string, "
                   "compliance_status string, " + _SCD,
    "dim_location": "location_key bigint, full_address string, city string, state string, zip_code string",
    "fact_shipments": "shipment_key bigint, driver_key bigint, vehicle_key bigint, client_key bigint, "
                      "carrier_key bigint, pickup_location_key bigint, delivery_location_key bigint, "
                      "delivery_date_key int, shipment_id int, tender_id int, shipment_type string, "
                      "delivery_status string, temp_requirements string, distance_miles decimal(10,2), "
                      "weight_lbs decimal(10,2), fuel_cost_usd decimal(10,2), rate_usd decimal(10,2), "
                      "profit_margin_usd decimal(10,2), etl_load_timestamp timestamp_ntz",
}


def materialize_star(spark: SparkSession, feeds: Mapping[str, DataFrame], gold: str,
                     load_ts: dt.datetime = DEFAULT_LOAD_TS) -> Star:
    """Build the star from all rows of ``feeds`` and write it under ``gold``; return it read back.

    The dimensions are written first, then the fact is resolved against them. Surrogate keys are
    numbered from 1. To keep a stored star up to date instead, see :mod:`lakeprep.plans.star_update`.
    """
    builders = {
        "dim_date": lambda: build_dim_date(spark),
        "dim_driver": lambda: build_dim_driver(feeds["driver"]),
        "dim_client": lambda: build_dim_client(feeds["client"]),
        "dim_carrier": lambda: build_dim_carrier(feeds["third_party_carrier"]),
        "dim_vehicle": lambda: build_dim_vehicle(feeds["vehicle"], feeds["trucks"], feeds["trailers"]),
        "dim_location": lambda: build_dim_location(feeds["shipment"]),
    }
    # Independent dimensions are written a few at a time.
    dims: dict[str, DataFrame] = dict(zip(builders, run_each(
        lambda n: write_and_read(builders[n](), f"{gold}/{n}"), builders)))

    service, service_rejects = build_dim_vehicle_service(feeds["service_event"], dims["dim_vehicle"])
    service = surrogate_key(service, ["service_event_id"], "service_key").select(*SERVICE_COLUMNS)
    dims["dim_vehicle_service"] = write_and_read(service, f"{gold}/dim_vehicle_service")

    # Resolved once; the fact and its rejects are two parts of it.
    resolved = resolve_shipments(feeds, dims).checkpoint()
    fact = surrogate_key(accepted_shipments(resolved, load_ts), ["shipment_id"], "shipment_key").select(*FACT_COLUMNS)
    return Star(**dims, fact_shipments=write_and_read(fact, f"{gold}/fact_shipments"),
                fact_rejects=write_and_read(rejected_shipments(resolved), f"{gold}/_rejects/fact_shipments"),
                service_rejects=write_and_read(service_rejects, f"{gold}/_rejects/dim_vehicle_service"))
