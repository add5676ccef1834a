"""Gold tables and their checks, as ``(spark, raw_dir)`` jobs.

:func:`star_for` builds the whole star once per Spark application and raw folder;
the dimension and fact jobs write their table as a new version under the
application's warehouse folder (see :func:`lakeprep.sources.tables.default_warehouse`)
and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.freight import gold as G
from lakeprep.freight import silver as S
from lakeprep.operators import integrity as I
from lakeprep.sources.store import source_state
from lakeprep.sources.tables import default_warehouse, read_current, run_each, write_and_read, write_version

_STARS: dict[tuple[str, str, str], G.Star] = {}


def star_for(spark: SparkSession, raw_dir: str) -> G.Star:
    """The Gold star of ``raw_dir``: written once per application and state of the raw feeds, then read back.

    Every dimension, the fact and each report read these written tables, so the
    cleaning, joins and key assignment run once however many reports follow.
    """
    key = (spark.sparkContext.applicationId, raw_dir, source_state(spark, raw_dir, G.FEEDS))
    if key not in _STARS:
        gold = f"{default_warehouse(spark, raw_dir)}/gold"
        _STARS[key] = G.materialize_star(spark, G.cleaned_feeds(spark, raw_dir), gold)
    return _STARS[key]


def dim_driver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type 1 driver dimension (latest attributes, keys in order of first appearance)."""
    return star_for(spark, raw_dir).dim_driver


def dim_client(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type 1 client dimension (latest attributes, keys in order of first appearance)."""
    return star_for(spark, raw_dir).dim_client


def dim_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type 1 carrier dimension (latest attributes, keys in order of first appearance)."""
    return star_for(spark, raw_dir).dim_carrier


def dim_vehicle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type 2 vehicle dimension over vehicles merged with truck and trailer attributes."""
    return star_for(spark, raw_dir).dim_vehicle


def dim_vehicle_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Service events on the current vehicle version (events of unknown vehicles are rejected)."""
    return star_for(spark, raw_dir).dim_vehicle_service


def dim_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Insert-only location dimension of pickup and delivery addresses."""
    return star_for(spark, raw_dir).dim_location


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).dim_date


def fact_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The shipment fact, one row per accepted shipment."""
    return star_for(spark, raw_dir).fact_shipments


def fact_shipment_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).fact_rejects


def write_unknown_members(star: G.Star, root: str) -> DataFrame:
    """Write the star with its N/A members as new versions under ``root``; how many fact rows point at them."""
    changed, report = G.apply_unknown_members(star)
    run_each(lambda table: write_version(table[1], f"{root}/{table[0]}"), changed.tables().items())
    return report


def unknown_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many fact rows point at the N/A member of each optional dimension, in a star written with them."""
    return write_unknown_members(star_for(spark, raw_dir), f"{default_warehouse(spark, raw_dir)}/gold_with_unknown")


def wide_shipments(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per fact row with the attributes of its members, from a star with its N/A members."""
    def member(dim: str, key: str, *columns: str) -> DataFrame:
        return tables[dim].select(key, *columns)

    def place(role: str) -> DataFrame:
        return tables["dim_location"].select(F.col("location_key").alias(f"{role}_location_key"),
                                             F.col("city").alias(f"{role}_city"), F.col("state").alias(f"{role}_state"))

    return (
        tables["fact_shipments"]
        .join(member("dim_driver", "driver_key", "first_name", "last_name"), "driver_key", "left")
        .join(member("dim_vehicle", "vehicle_key", "vehicle_id", "vehicle_type"), "vehicle_key", "left")
        .join(member("dim_client", "client_key", "client_id", "company_name"), "client_key", "left")
        .join(member("dim_carrier", "carrier_key", "carrier_name"), "carrier_key", "left")
        .join(place("pickup"), "pickup_location_key", "left").join(place("delivery"), "delivery_location_key", "left")
        .select("shipment_id", "shipment_type", "delivery_status", "temp_requirements",
                F.to_date(F.col("delivery_date_key").cast("string"), "yyyyMMdd").alias("delivery_date"),
                "driver_key", F.col("first_name").alias("driver_first_name"), F.col("last_name").alias("driver_last_name"),
                "vehicle_key", "vehicle_id", "vehicle_type", "client_id", "company_name", "carrier_key", "carrier_name",
                "pickup_city", "pickup_state", "delivery_city", "delivery_state", "distance_miles", "weight_lbs", "fuel_cost_usd",
                "rate_usd", "profit_margin_usd")
    )


def shipment_wide_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored wide shipment table for reporting; an absent driver, vehicle or carrier shows N/A."""
    star, root = star_for(spark, raw_dir), f"{default_warehouse(spark, raw_dir)}/gold_with_unknown"
    write_unknown_members(star, root)
    stored = {name: read_current(spark, f"{root}/{name}") for name in star.tables()}
    return write_and_read(wide_shipments(stored), f"{root}/wide_shipments")


# Gold foreign keys: (name, child table, child column, parent table, parent column).
GOLD_FOREIGN_KEYS = (
    ("fact_shipments.driver_key", "fact_shipments", "driver_key", "dim_driver", "driver_key"),
    ("fact_shipments.vehicle_key", "fact_shipments", "vehicle_key", "dim_vehicle", "vehicle_key"),
    ("fact_shipments.client_key", "fact_shipments", "client_key", "dim_client", "client_key"),
    ("fact_shipments.carrier_key", "fact_shipments", "carrier_key", "dim_carrier", "carrier_key"),
    ("fact_shipments.pickup_location_key", "fact_shipments", "pickup_location_key", "dim_location", "location_key"),
    ("fact_shipments.delivery_location_key", "fact_shipments", "delivery_location_key", "dim_location",
     "location_key"),
    ("fact_shipments.delivery_date_key", "fact_shipments", "delivery_date_key", "dim_date", "date_key"),
    ("dim_vehicle_service.vehicle_key", "dim_vehicle_service", "vehicle_key", "dim_vehicle", "vehicle_key"),
)


def gold_foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return I.union_all([
        I.orphan_count(name, tables[child], [col], tables[parent], [key])
        for name, child, col, parent, key in GOLD_FOREIGN_KEYS
    ])


def check_gold_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold_foreign_key_report(star_for(spark, raw_dir).tables())


# Declared NOT NULL columns and text limits of the Gold tables.
_SCD_NOT_NULL = ("effective_date", "is_current")
GOLD_NOT_NULL = {
    "dim_date": ("date_key", "full_date", "day", "month", "month_name", "quarter", "year", "weekday_name",
                 "is_weekend"),
    "dim_driver": ("driver_key", "driver_id", *_SCD_NOT_NULL),
    "dim_vehicle": ("vehicle_key", "vehicle_id", *_SCD_NOT_NULL),
    "dim_vehicle_service": ("service_key", "vehicle_key", "service_event_id"),
    "dim_client": ("client_key", "client_id", *_SCD_NOT_NULL),
    "dim_carrier": ("carrier_key", "carrier_id", *_SCD_NOT_NULL),
    "dim_location": ("location_key", "full_address"),
    "fact_shipments": ("shipment_key", "client_key", "pickup_location_key", "delivery_location_key",
                       "delivery_date_key", "shipment_id", "tender_id", "shipment_type", "etl_load_timestamp"),
}
GOLD_TEXT_LIMITS = {
    "dim_date": {"month_name": 20, "weekday_name": 20},
    "dim_driver": {c: 50 for c in ("first_name", "last_name", "license_number", "hos_status", "availability",
                                   "city", "state")},
    "dim_vehicle": {"vehicle_id": 20, "vehicle_type": 10, "vehicle_status": 50, "registration_number": 50,
                    "engine_type": 50, "trailer_type": 50},
    "dim_vehicle_service": {"service_type": 50, "event_description": 200, "outcome": 50},
    "dim_client": {"company_name": 100, "point_of_contact": 100, "billing_address": 100},
    "dim_carrier": {"carrier_name": 100, "point_of_contact": 100, "compliance_status": 50},
    "dim_location": {"full_address": 200, "city": 100, "state": 100, "zip_code": 10},
    "fact_shipments": {"shipment_type": 20, "delivery_status": 50, "temp_requirements": 50},
}


def not_null_length_report(tables: dict[str, DataFrame]) -> DataFrame:
    return I.union_all([
        I.not_null_and_length(name, df, GOLD_NOT_NULL[name], GOLD_TEXT_LIMITS[name]) for name, df in tables.items()
    ])


def check_not_null_and_length(spark: SparkSession, raw_dir: str) -> DataFrame:
    return not_null_length_report(star_for(spark, raw_dir).tables())


# Silver keys checked for uniqueness.
SILVER_KEYS = (
    ("vehicle", ("vehicle_id",)), ("vehicle", ("registration_number",)), ("trucks", ("truck_id",)),
    ("trailers", ("trailer_id",)), ("service_event", ("service_event_id",)), ("driver", ("driver_id",)),
    ("client", ("client_id",)), ("third_party_carrier", ("carrier_id",)), ("tender", ("tender_id",)),
    ("shipment", ("shipment_id",)), ("internal_shipment", ("internal_shipment_id",)),
    ("brokered_shipment", ("brokered_shipment_id",)), ("dispatch", ("shipment_id", "driver_id", "truck_id")),
)


def unique_key_report(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    parts = [I.duplicate_key_summary(t, silver[t], keys) for t, keys in SILVER_KEYS]
    # The static calendar is generated, not loaded, so only the loaded Gold tables are checked.
    parts += [I.duplicate_key_summary(name, df, (df.columns[0],)) for name, df in gold.items() if name != "dim_date"]
    parts.append(I.duplicate_key_summary("fact_shipments", gold["fact_shipments"], ("shipment_id",)))
    return I.union_all(parts)


def check_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unique_key_report(S.stored_silver(spark, raw_dir), star_for(spark, raw_dir).tables())


# Silver foreign keys: (child table, child column, parent table, parent column).
SILVER_FOREIGN_KEYS = (
    ("trucks", "vehicle_id", "vehicle", "vehicle_id"),
    ("trailers", "vehicle_id", "vehicle", "vehicle_id"),
    ("service_event", "vehicle_id", "vehicle", "vehicle_id"),
    ("tender", "client_id", "client", "client_id"),
    ("shipment", "tender_id", "tender", "tender_id"),
    ("shipment", "assigned_driver_id", "driver", "driver_id"),
    ("dispatch", "driver_id", "driver", "driver_id"),
    ("internal_shipment", "internal_shipment_id", "shipment", "shipment_id"),
    ("brokered_shipment", "brokered_shipment_id", "shipment", "shipment_id"),
    ("brokered_shipment", "carrier_id", "third_party_carrier", "carrier_id"),
    ("dispatch", "shipment_id", "internal_shipment", "internal_shipment_id"),
    ("dispatch", "truck_id", "trucks", "truck_id"),
    ("dispatch", "trailer_id", "trailers", "trailer_id"),
)


def silver_foreign_key_report(silver: dict[str, DataFrame]) -> DataFrame:
    return I.union_all([
        I.orphan_values(f"{c}.{cc}", silver[c], cc, f"{p}.{pc}", silver[p], pc)
        for c, cc, p, pc in SILVER_FOREIGN_KEYS
    ])


def check_silver_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_foreign_key_report(S.stored_silver(spark, raw_dir))


def trailer_cross_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dispatch trailer ids that are not current trailers, with what they are instead."""
    dispatch = S.stored_silver(spark, raw_dir)["dispatch"].filter(F.col("trailer_id").isNotNull())
    current = star_for(spark, raw_dir).dim_vehicle.filter("is_current").select(
        F.col("vehicle_id").alias("trailer_id"), "vehicle_type"
    )
    counted = dispatch.groupBy("trailer_id").agg(F.count(F.lit(1)).cast("long").alias("dispatch_rows"))
    joined = counted.join(current, "trailer_id", "left")
    return joined.filter(F.col("vehicle_type").isNull() | (F.col("vehicle_type") != "Trailer")).select(
        "trailer_id", "dispatch_rows", F.col("vehicle_type").alias("found_as")
    )
