"""The twelve Silver tables of the freight carrier, declared as :class:`TableSpec` s.

Each raw feed lands with lower-case source headers and three landing columns.
A spec names each Silver column, the raw column it comes from, its cleaning rule
and a short description, followed by the data-quality rules in the order they run.
"""

from __future__ import annotations

from lakeprep.operators.conform import ColumnSpec as Col
from lakeprep.operators.conform import QualityRule as Rule
from lakeprep.operators.conform import TableSpec

# Canonical values of each standardized column, with the extra spellings that map
# onto them. Every canonical value also matches itself in any letter case.
VEHICLE_STATUS = {
    "Active": "Active",
    "Dormant": "Dormant",
    "Parked": "Parked",
    "UnderMaintenance": "UnderMaintenance",
    "Undermaintainence": "UnderMaintenance",
    "Undermaintenance": "UnderMaintenance",
}
VEHICLE_TYPE = {"Truck": "Truck", "Trailer": "Trailer"}
ENGINE_TYPE = {"Diesel": "Diesel", "Gasoline": "Gasoline", "Electric": "Electric"}
TRAILER_TYPE = {"Flatbed": "Flatbed", "Dryvan": "Dryvan", "Lowboy": "Lowboy", "Stepdeck": "Stepdeck"}
SERVICE_TYPE = {
    "Repair": "Repair",
    "Maintenance": "Maintenance",
    "Maintainence": "Maintenance",
    "Tires": "Tires",
    "Replace_Part": "Replace_Part",
}
SERVICE_OUTCOME = {
    "Ready_For_Dispatch": "Ready_for_Dispatch",
    "Under_Maintenance": "Under_Maintenance",
    "Under_Maintainence": "Under_Maintenance",
}
COMPLIANCE = {"Compliant": "Compliant", "Non-Compliant": "Non-Compliant"}
AVAILABILITY = {"Available": "Available", "Unavailable": "Unavailable"}
TEMPERATURE = {
    "Ambient": "Ambient",
    "Frozen": "Frozen",
    "Deep Frozen": "Deep Frozen",
    "Deep_Frozen": "Deep Frozen",
    "Controlled Cool": "Controlled Cool",
    "Controlled_Cool": "Controlled Cool",
}
DELIVERY_STATUS = {
    "Delivered": "Delivered",
    "Pending": "Pending",
    "In_Transit": "In_Transit",
    "In Transit": "In_Transit",
}
BROKERED_STATUS = {"Delivered": "Delivered", "Pending": "Pending"}

# The earliest licence expiry date accepted without a warning.
LICENSE_EXPIRY_FLOOR = "2000-01-01"


def _null(col: str, stage: int = 1) -> Rule:
    return Rule(col, "null", "drop", stage)


VEHICLE = TableSpec(
    "vehicle",
    ("vehicle_id", "registration_number", "last_service_date", "next_service_date", "v_status", "v_type"),
    (
        Col("vehicle_id", "vehicle_id", "id", description="Vehicle identifier; trucks and trailers share it."),
        Col("registration_number", "registration_number", "trim", description="Registration number."),
        Col("last_service_date", "last_service_date", "ts", description="Last recorded service; NULL if none."),
        Col("next_service_date", "next_service_date", "ts", description="Next scheduled service."),
        Col("vehicle_status", "v_status", "map", VEHICLE_STATUS,
            "Operational status: Active, Dormant, Parked or UnderMaintenance."),
        Col("vehicle_type", "v_type", "map", VEHICLE_TYPE, "Truck or Trailer."),
    ),
    (_null("vehicle_id"),),
    "Fleet register of trucks and trailers.",
)

TRUCKS = TableSpec(
    "trucks",
    ("truck_id", "license_plate", "engine_type", "current_mileage"),
    (
        Col("truck_id", "truck_id", "id", description="Truck identifier, a vehicle_id."),
        Col("license_plate", "license_plate", "id", description="Licence plate, upper case."),
        Col("engine_type", "engine_type", "map", ENGINE_TYPE, "Diesel, Gasoline or Electric."),
        Col("current_mileage_k", "current_mileage", "int",
            description="Odometer in thousands of miles; negative readings are blanked."),
        Col("vehicle_id", "truck_id", "id", description="Parent vehicle."),
    ),
    (_null("truck_id"), Rule("current_mileage", "negative", "nullify", 2)),
    "Truck subtype of vehicle.",
)

TRAILERS = TableSpec(
    "trailers",
    ("trailer_id", "capacity", "trailer_type", "refrigeration"),
    (
        Col("trailer_id", "trailer_id", "id", description="Trailer identifier, a vehicle_id."),
        Col("capacity_lbs", "capacity", "dec", description="Load capacity in pounds; non-positive values are blanked."),
        Col("trailer_type", "trailer_type", "map", TRAILER_TYPE, "Flatbed, Dryvan, Lowboy or Stepdeck."),
        Col("has_refrigeration", "refrigeration", "boolean", description="Refrigerated trailer."),
        Col("vehicle_id", "trailer_id", "id", description="Parent vehicle."),
    ),
    (_null("trailer_id"), Rule("capacity", "non_positive", "nullify", 2)),
    "Trailer subtype of vehicle.",
)

SERVICE_EVENT = TableSpec(
    "service_event",
    ("service_event_id", "service_date", "service_type", "description", "outcome", "mechanic_cost", "vehicle_id"),
    (
        Col("service_event_id", "service_event_id", "int", description="Workshop event identifier."),
        Col("service_date", "service_date", "ts", description="When the work was done."),
        Col("service_type", "service_type", "map", SERVICE_TYPE, "Repair, Maintenance, Tires or Replace_Part."),
        Col("event_description", "description", "trim", description="Free-text work notes."),
        Col("outcome", "outcome", "map", SERVICE_OUTCOME, "Ready_for_Dispatch or Under_Maintenance."),
        Col("mechanic_cost_usd", "mechanic_cost", "dec", description="Labour and parts in USD."),
        Col("vehicle_id", "vehicle_id", "id", description="Serviced vehicle."),
    ),
    (_null("service_event_id"), Rule("mechanic_cost", "negative", "drop", 2)),
    "Workshop events per vehicle.",
)

DRIVER = TableSpec(
    "driver",
    ("driver_id", "first_name", "last_name", "license_number", "license_expiry_date", "hos", "phone",
     "email", "address", "city", "state", "zip", "availability"),
    (
        Col("driver_id", "driver_id", "int", description="Driver identifier."),
        Col("first_name", "first_name", "trim", description="Given name."),
        Col("last_name", "last_name", "trim", description="Family name."),
        Col("license_number", "license_number", "id", description="Commercial licence number, upper case."),
        Col("license_expiry_date", "license_expiry_date", "date", description="Licence expiry date."),
        Col("hos_status", "hos", "map", COMPLIANCE, "Hours-of-service status: Compliant or Non-Compliant."),
        Col("phone", "phone", "trim", description="Contact phone."),
        Col("email", "email", "email", description="Contact e-mail, lower case."),
        Col("address", "address", "trim", description="Street address."),
        Col("city", "city", "title", description="City, each word capitalised."),
        Col("state", "state", "trim", description="State code."),
        Col("zip_code", "zip", "int", description="ZIP code as a number (leading zeros lost)."),
        Col("availability", "availability", "map", AVAILABILITY, "Available or Unavailable."),
    ),
    (_null("driver_id"), Rule("license_expiry_date", "before", "flag", 2, bound=LICENSE_EXPIRY_FLOOR,
                              name="before_2000")),
    "Driver master data.",
)

CLIENT = TableSpec(
    "client",
    ("client_id", "company_name", "point_of_contact", "phone", "email", "billing_address"),
    (
        Col("client_id", "client_id", "int", description="Shipper identifier."),
        Col("company_name", "company_name", "trim", description="Company name."),
        Col("point_of_contact", "point_of_contact", "trim", description="Contact person."),
        Col("phone", "phone", "trim", description="Contact phone."),
        Col("email", "email", "email", description="Contact e-mail, lower case."),
        Col("billing_address", "billing_address", "trim", description="Billing address."),
    ),
    (_null("client_id"),),
    "Shippers that tender loads.",
)

THIRD_PARTY_CARRIER = TableSpec(
    "third_party_carrier",
    ("carrier_id", "carrier_name", "point_of_contact", "phone", "email", "compliance_status"),
    (
        Col("carrier_id", "carrier_id", "int", description="Carrier identifier."),
        Col("carrier_name", "carrier_name", "trim", description="Carrier name."),
        Col("point_of_contact", "point_of_contact", "trim", description="Contact person."),
        Col("phone", "phone", "trim", description="Contact phone."),
        Col("email", "email", "email", description="Contact e-mail, lower case."),
        Col("compliance_status", "compliance_status", "map", COMPLIANCE, "Compliant or Non-Compliant."),
    ),
    (_null("carrier_id"),),
    "Carriers that take brokered loads.",
)

TENDER = TableSpec(
    "tender",
    ("tender_id", "product_description", "pickup_location", "dropoff_location", "expected_delivery_date",
     "temp_requirements", "weight", "distance", "client_id"),
    (
        Col("tender_id", "tender_id", "int", description="Client order identifier."),
        Col("product_description", "product_description", "trim", description="Goods to move."),
        Col("pickup_location", "pickup_location", "trim", description="Requested pickup address."),
        Col("dropoff_location", "dropoff_location", "trim", description="Requested drop-off address."),
        Col("expected_delivery_date", "expected_delivery_date", "ts", description="Promised delivery time."),
        Col("temp_requirements", "temp_requirements", "map", TEMPERATURE,
            "Ambient, Frozen, Deep Frozen or Controlled Cool."),
        Col("weight_lbs", "weight", "dec", description="Weight in pounds, positive."),
        Col("distance_miles", "distance", "dec", description="Planned distance in miles, positive."),
        Col("client_id", "client_id", "int", description="Ordering client."),
    ),
    (_null("tender_id"), Rule("weight", "non_positive", "drop", 2), Rule("distance", "non_positive", "drop", 2)),
    "Client orders (tenders).",
)

SHIPMENT = TableSpec(
    "shipment",
    ("shipment_id", "pickup_point", "delivery_point", "delivery_status", "delivery_date", "temp_requirements",
     "assigned_driver_id", "distance", "tender_id"),
    (
        Col("shipment_id", "shipment_id", "int", description="Shipment identifier."),
        Col("pickup_point", "pickup_point", "trim", description="Actual pickup address."),
        Col("delivery_point", "delivery_point", "trim", description="Actual delivery address."),
        Col("delivery_status", "delivery_status", "map", DELIVERY_STATUS, "Delivered, Pending or In_Transit."),
        Col("delivery_date", "delivery_date", "ts", description="Delivery time, set once delivered."),
        Col("temp_requirements", "temp_requirements", "map", TEMPERATURE,
            "Temperature requirement; checked against the tender's."),
        Col("assigned_driver_id", "assigned_driver_id", "int", description="Planned driver; empty for brokered loads."),
        Col("distance_miles", "distance", "dec", description="Driven distance in miles, positive."),
        Col("tender_id", "tender_id", "int", description="Originating tender."),
    ),
    (
        Rule("shipment_id", "duplicate", "flag", 0, key=("shipment_id",)),
        Rule("distance", "non_positive", "drop", 1),
        Rule("temp_requirements", "mismatch", "flag", 2),
    ),
    "Movements of goods, at most one per tender.",
)

INTERNAL_SHIPMENT = TableSpec(
    "internal_shipment",
    ("internal_shipment_id", "fuel_costs"),
    (
        Col("internal_shipment_id", "internal_shipment_id", "int", description="Shipment run on own trucks."),
        Col("fuel_cost_usd", "fuel_costs", "dec", description="Fuel cost in USD."),
    ),
    (Rule("fuel_costs", "negative", "drop", 1),),
    "Own-fleet subtype of shipment.",
)

BROKERED_SHIPMENT = TableSpec(
    "brokered_shipment",
    ("brokered_shipment_id", "b_status", "profit_margin", "rate", "carrier_id"),
    (
        Col("brokered_shipment_id", "brokered_shipment_id", "int", description="Shipment sold to a carrier."),
        Col("brokered_status", "b_status", "map", BROKERED_STATUS, "Delivered or Pending."),
        Col("profit_margin_usd", "profit_margin", "dec", description="Margin in USD; negative means a loss."),
        Col("rate_usd", "rate", "dec", description="Rate charged in USD, positive."),
        Col("carrier_id", "carrier_id", "int", description="Carrier that ran the load."),
    ),
    (Rule("rate", "non_positive", "drop", 1), Rule("profit_margin", "negative", "flag", 1)),
    "Brokered subtype of shipment.",
)

DISPATCH = TableSpec(
    "dispatch",
    ("shipment_id", "driver_id", "truck_id", "trailer_id"),
    (
        Col("shipment_id", "shipment_id", "int", description="Dispatched own-fleet shipment."),
        Col("driver_id", "driver_id", "int", description="Driver assigned."),
        Col("truck_id", "truck_id", "id", description="Truck assigned."),
        Col("trailer_id", "trailer_id", "id", description="Trailer assigned, if any."),
    ),
    (
        Rule("shipment_id", "duplicate", "flag", 0, key=("shipment_id", "driver_id", "truck_id")),
        _null("shipment_id", 1),
        _null("driver_id", 2),
        _null("truck_id", 3),
    ),
    "Assignment of shipments to driver, truck and trailer.",
)

# In the order the Silver job runs them (tender before shipment).
SILVER_TABLES = (
    VEHICLE, TRUCKS, TRAILERS, SERVICE_EVENT, DRIVER, CLIENT, THIRD_PARTY_CARRIER,
    TENDER, SHIPMENT, INTERNAL_SHIPMENT, BROKERED_SHIPMENT, DISPATCH,
)
SPECS = {s.name: s for s in SILVER_TABLES}

# Documented value lists of the standardized Silver columns.
DOMAINS = {
    "vehicle": {"vehicle_status": ["Active", "Dormant", "Parked", "UnderMaintenance"],
                "vehicle_type": ["Truck", "Trailer"]},
    "trucks": {"engine_type": ["Diesel", "Gasoline", "Electric"]},
    "trailers": {"trailer_type": ["Flatbed", "Dryvan", "Lowboy", "Stepdeck"]},
    "service_event": {"service_type": ["Repair", "Maintenance", "Tires", "Replace_Part"],
                      "outcome": ["Ready_for_Dispatch", "Under_Maintenance"]},
    "driver": {"hos_status": ["Compliant", "Non-Compliant"], "availability": ["Available", "Unavailable"]},
    "third_party_carrier": {"compliance_status": ["Compliant", "Non-Compliant"]},
    "tender": {"temp_requirements": ["Ambient", "Frozen", "Deep Frozen", "Controlled Cool"]},
    "shipment": {"temp_requirements": ["Ambient", "Frozen", "Deep Frozen", "Controlled Cool"],
                 "delivery_status": ["Delivered", "Pending", "In_Transit"]},
    "brokered_shipment": {"brokered_status": ["Delivered", "Pending"]},
}
