"""Reference SQL (DuckDB dialect) of the jobs on history, fleet use and accounting."""

from __future__ import annotations

from lakeprep.freight import silver_tables as T
from lakeprep.freight.reference_sql import _FACT_BASE, _SERVICE_BASE, DIM_VEHICLE_SQL, LANDING
from lakeprep.operators.conform_sql import clean_select_sql, q

_LANDED = (*LANDING, "source_filename")


def _newest_first(spec) -> str:
    return "load_date DESC, ingestion_timestamp DESC, " + ", ".join(
        f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in spec.target_columns)


def _changes_sql(dimension: str, spec, key: str, attrs: tuple[str, ...]) -> str:
    days = (f"SELECT * FROM ({clean_select_sql(spec, keep=LANDING)}) WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key}, load_date ORDER BY {_newest_first(spec)}) = 1")
    return "\nUNION ALL\n".join(
        f"SELECT {q(dimension)} AS dimension, {key} AS member_id, {q(a)} AS column_name, load_date AS changed_on, old_value, new_value "
        f"FROM (SELECT {key}, load_date, CAST({a} AS VARCHAR) AS new_value, lag(CAST({a} AS VARCHAR)) OVER w AS old_value, "
        f"lag(load_date) OVER w AS before FROM ({days}) WINDOW w AS (PARTITION BY {key} ORDER BY load_date)) "
        "WHERE before IS NOT NULL AND old_value IS DISTINCT FROM new_value" for a in attrs)


MEMBER_CHANGE_LOG_SQL = "\nUNION ALL\n".join([
    _changes_sql("dim_driver", T.DRIVER, "driver_id", ("first_name", "last_name", "license_number", "license_expiry_date",
                                                       "hos_status", "availability", "city", "state")),
    _changes_sql("dim_client", T.CLIENT, "client_id", ("company_name", "point_of_contact", "billing_address")),
    _changes_sql("dim_carrier", T.THIRD_PARTY_CARRIER, "carrier_id", ("carrier_name", "point_of_contact", "compliance_status")),
])

SHIPMENT_LIFECYCLE_SQL = f"""
WITH s AS ({clean_select_sql(T.SHIPMENT, keep=LANDING)}), t AS ({clean_select_sql(T.TENDER, keep=LANDING)}),
d AS ({clean_select_sql(T.DISPATCH, keep=LANDING)}),
l AS (SELECT * FROM s WHERE shipment_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY {_newest_first(T.SHIPMENT)}) = 1),
m AS (SELECT shipment_id, tender_id, delivery_status,
             (SELECT min(load_date) FROM t WHERE t.tender_id = l.tender_id) AS tendered_date,
             (SELECT min(load_date) FROM s WHERE s.shipment_id = l.shipment_id) AS created_date,
             (SELECT min(load_date) FROM d WHERE d.shipment_id = l.shipment_id) AS dispatched_date,
             (SELECT min(load_date) FROM s WHERE s.shipment_id = l.shipment_id AND delivery_status = 'In_Transit') AS in_transit_date,
             CASE WHEN delivery_status = 'Delivered' THEN CAST(delivery_date AS DATE) END AS delivered_date
      FROM l)
SELECT *, CAST(dispatched_date - tendered_date AS INTEGER) AS days_to_dispatch,
       CAST(delivered_date - tendered_date AS INTEGER) AS days_to_delivery
FROM m
"""


def _outcome_sql(spec, key: str, measure: str) -> str:
    return f"""SELECT {q(measure)} AS measure, {measure} AS value,
        CASE WHEN {key} IS NULL OR {key} NOT IN (SELECT shipment_id FROM s) THEN 'no_shipment'
             WHEN row_number() OVER (PARTITION BY {key} ORDER BY {_newest_first(spec)}) > 1 THEN 'superseded'
             WHEN {key} IN (SELECT shipment_id FROM cls WHERE reason IS NOT NULL) THEN 'rejected' ELSE 'loaded' END AS outcome
        FROM ({clean_select_sql(spec, keep=LANDING)})"""


GOLD_RECONCILIATION_SQL = f"""WITH {_FACT_BASE},
o AS ({_outcome_sql(T.SHIPMENT, 'shipment_id', 'distance_miles')}
      UNION ALL {_outcome_sql(T.INTERNAL_SHIPMENT, 'internal_shipment_id', 'fuel_cost_usd')}
      UNION ALL {_outcome_sql(T.BROKERED_SHIPMENT, 'brokered_shipment_id', 'rate_usd')}
      UNION ALL {_outcome_sql(T.BROKERED_SHIPMENT, 'brokered_shipment_id', 'profit_margin_usd')}),
k AS (SELECT unnest(['distance_miles', 'fuel_cost_usd', 'rate_usd', 'profit_margin_usd']) AS measure),
g AS (SELECT measure, unnest(['no_shipment', 'superseded', 'rejected', 'loaded']) AS outcome FROM k)
SELECT g.measure, g.outcome, count(o.measure) AS rows, CAST(coalesce(sum(o.value), 0) AS DECIMAL(20,2)) AS total
FROM g LEFT JOIN o ON g.measure = o.measure AND g.outcome = o.outcome GROUP BY g.measure, g.outcome
"""

SHIPMENT_WIDE_TABLE_SQL = f"""WITH {_FACT_BASE}
SELECT f.shipment_id, f.shipment_type, f.delivery_status, f.temp_requirements,
       CAST(strptime(CAST(f.delivery_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS delivery_date,
       coalesce(f.driver_key, -1) AS driver_key,
       CASE WHEN f.driver_key IS NULL THEN 'N/A' ELSE dd.first_name END AS driver_first_name,
       CASE WHEN f.driver_key IS NULL THEN 'N/A' ELSE dd.last_name END AS driver_last_name,
       coalesce(f.vehicle_key, -1) AS vehicle_key,
       CASE WHEN f.vehicle_key IS NULL THEN 'N/A' ELSE dv.vehicle_id END AS vehicle_id,
       CASE WHEN f.vehicle_key IS NULL THEN 'N/A' ELSE dv.vehicle_type END AS vehicle_type,
       dc.client_id, dc.company_name, coalesce(f.carrier_key, -1) AS carrier_key,
       CASE WHEN f.carrier_key IS NULL THEN 'N/A' ELSE dca.carrier_name END AS carrier_name,
       p.city AS pickup_city, p.state AS pickup_state, d.city AS delivery_city, d.state AS delivery_state,
       f.distance_miles, f.weight_lbs, f.fuel_cost_usd, f.rate_usd, f.profit_margin_usd
FROM fact f LEFT JOIN dd USING (driver_key) LEFT JOIN dv USING (vehicle_key) LEFT JOIN dc USING (client_key)
LEFT JOIN dca USING (carrier_key) LEFT JOIN dl p ON f.pickup_location_key = p.location_key
LEFT JOIN dl d ON f.delivery_location_key = d.location_key
"""


def _origin_sql(feed: str, spec, key: str, match: str) -> str:
    return f"""SELECT f.shipment_id, {q(feed)} AS feed, r.source_filename, r.load_date, r.ingestion_timestamp FROM fact f JOIN
        (SELECT * FROM ({clean_select_sql(spec, keep=_LANDED)})
         QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {_newest_first(spec)}, source_filename DESC) = 1) r ON {match}"""


FACT_LINEAGE_SQL = f"""WITH {_FACT_BASE}
{_origin_sql('shipment', T.SHIPMENT, 'shipment_id', 'f.shipment_id = r.shipment_id')}
UNION ALL {_origin_sql('tender', T.TENDER, 'tender_id', 'f.tender_id = r.tender_id')}
UNION ALL {_origin_sql('internal_shipment', T.INTERNAL_SHIPMENT, 'internal_shipment_id',
                       "f.shipment_id = r.internal_shipment_id AND f.shipment_type = 'Internal'")}
UNION ALL {_origin_sql('brokered_shipment', T.BROKERED_SHIPMENT, 'brokered_shipment_id',
                       "f.shipment_id = r.brokered_shipment_id AND f.shipment_type = 'Brokered'")}
UNION ALL SELECT f.shipment_id, 'dispatch', r.source_filename, r.load_date, r.ingestion_timestamp FROM fact f JOIN
    (SELECT * FROM ({clean_select_sql(T.DISPATCH, keep=_LANDED)})
     QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY driver_id NULLS FIRST, truck_id NULLS FIRST, trailer_id NULLS FIRST,
                                load_date DESC, ingestion_timestamp DESC, source_filename DESC) = 1) r ON f.shipment_id = r.shipment_id
"""

_DELIVERED = "CAST(strptime(CAST(f.delivery_date_key AS VARCHAR), '%Y%m%d') AS DATE)"

TRUCK_UTILIZATION_SQL = f"""WITH {_FACT_BASE}, lc AS ({SHIPMENT_LIFECYCLE_SQL}),
stop AS (SELECT max(load_date) AS d FROM (SELECT load_date FROM vehicle UNION ALL SELECT load_date FROM trucks
                                          UNION ALL SELECT load_date FROM trailers)),
day AS (SELECT dv.vehicle_id, CAST(x.d AS DATE) AS d, coalesce(dv.vehicle_status = 'Active', FALSE) AS active
        FROM dv, stop, LATERAL (SELECT unnest(generate_series(dv.effective_date, coalesce(dv.expiry_date - 1, stop.d), INTERVAL 1 DAY)) AS d) x
        WHERE dv.vehicle_id IN (SELECT vehicle_id FROM dv WHERE is_current AND vehicle_type = 'Truck') AND x.d <= stop.d),
trip AS (SELECT dv.vehicle_id, lc.dispatched_date AS a, {_DELIVERED} AS b
         FROM fact f JOIN dv USING (vehicle_key) JOIN lc USING (shipment_id)),
busy AS (SELECT day.*, count(trip.vehicle_id) AS trips FROM day LEFT JOIN trip ON day.vehicle_id = trip.vehicle_id AND day.d BETWEEN trip.a AND trip.b
         GROUP BY day.vehicle_id, day.d, day.active),
m AS (SELECT vehicle_id, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS INTEGER) AS known_days,
             CAST(count(*) FILTER (WHERE active) AS INTEGER) AS active_days, CAST(count(*) FILTER (WHERE trips >= 1) AS INTEGER) AS busy_days,
             CAST(count(*) FILTER (WHERE trips >= 2) AS INTEGER) AS double_booked_days,
             CAST(count(*) FILTER (WHERE trips >= 1 AND NOT active) AS INTEGER) AS busy_inactive_days
      FROM busy GROUP BY ALL)
SELECT *, CASE WHEN active_days > 0 THEN CAST(busy_days - busy_inactive_days AS DOUBLE) / active_days END AS utilization FROM m
"""

OVERDUE_SERVICE_DISPATCH_SQL = f"""WITH {_FACT_BASE}, {_SERVICE_BASE.strip().removeprefix(f"dv AS ({DIM_VEHICLE_SQL}),")},
trip AS (SELECT f.shipment_id, dv.vehicle_id, {_DELIVERED} AS delivery_date FROM fact f JOIN dv USING (vehicle_key))
SELECT t.shipment_id, t.vehicle_id, t.delivery_date, v.vehicle_status, v.next_service_date,
       CAST(t.delivery_date - v.next_service_date AS INTEGER) AS days_overdue
FROM trip t JOIN dv v ON t.vehicle_id = v.vehicle_id AND v.effective_date <= t.delivery_date
     AND (v.expiry_date IS NULL OR t.delivery_date < v.expiry_date)
WHERE v.next_service_date < t.delivery_date AND NOT EXISTS (
    SELECT 1 FROM dvs e JOIN dv o ON e.vehicle_key = o.vehicle_key
    WHERE o.vehicle_id = t.vehicle_id AND CAST(e.service_date AS DATE) BETWEEN v.next_service_date AND t.delivery_date)
"""

HISTORY_SQL = {
    "member_change_log": MEMBER_CHANGE_LOG_SQL,
    "shipment_lifecycle": SHIPMENT_LIFECYCLE_SQL,
    "gold_reconciliation": GOLD_RECONCILIATION_SQL,
    "shipment_wide_table": SHIPMENT_WIDE_TABLE_SQL,
    "fact_lineage": FACT_LINEAGE_SQL,
    "truck_utilization": TRUCK_UTILIZATION_SQL,
    "overdue_service_dispatch": OVERDUE_SERVICE_DISPATCH_SQL,
}
