"""Reference SQL (DuckDB dialect) for the freight jobs, used to test them.

Each constant is a single SELECT over the raw tables registered as views under
their own names, stating what the job of the same name returns. The cleaning
rules are rendered from the same table declarations by
:mod:`lakeprep.operators.conform_sql`, whose SQL is written independently of the
Spark expressions.
"""

from __future__ import annotations

from lakeprep.freight import silver_tables as T
from lakeprep.operators.conform_sql import clean_select_sql, column_sql, kept_sql, mapped, q, rule_counts_sql

LANDING = ("load_date", "ingestion_timestamp")

SILVER_VEHICLE_SQL = clean_select_sql(T.VEHICLE)
SILVER_TRUCKS_SQL = clean_select_sql(T.TRUCKS)
SILVER_TRAILERS_SQL = clean_select_sql(T.TRAILERS)
SILVER_SERVICE_EVENT_SQL = clean_select_sql(T.SERVICE_EVENT)
SILVER_DRIVER_SQL = clean_select_sql(T.DRIVER)
SILVER_CLIENT_SQL = clean_select_sql(T.CLIENT)
SILVER_THIRD_PARTY_CARRIER_SQL = clean_select_sql(T.THIRD_PARTY_CARRIER)
SILVER_TENDER_SQL = clean_select_sql(T.TENDER)
SILVER_SHIPMENT_SQL = clean_select_sql(T.SHIPMENT)
SILVER_INTERNAL_SHIPMENT_SQL = clean_select_sql(T.INTERNAL_SHIPMENT)
SILVER_BROKERED_SHIPMENT_SQL = clean_select_sql(T.BROKERED_SHIPMENT)
SILVER_DISPATCH_SQL = clean_select_sql(T.DISPATCH)

DQ_DUPLICATE_KEY_SQL = """
SELECT shipment_id, count(*) AS occurrences FROM shipment GROUP BY shipment_id HAVING count(*) >= 2
"""

DQ_DUPLICATE_COMPOSITE_KEY_SQL = """
SELECT shipment_id, driver_id, truck_id, count(*) AS occurrences
FROM dispatch GROUP BY shipment_id, driver_id, truck_id HAVING count(*) >= 2
"""

_SHIP_TEMPS = (
    f"SELECT {column_sql(T.SHIPMENT.columns[-1], 'tender_id')} AS tid, temp_requirements AS raw_temp, "
    f"{mapped('temp_requirements', T.TEMPERATURE)} AS std_temp FROM shipment WHERE {kept_sql(T.SHIPMENT, 2)}"
)

DQ_CROSS_TABLE_CONSISTENCY_SQL = f"""
WITH t AS ({SILVER_TENDER_SQL}), s AS ({_SHIP_TEMPS})
SELECT CAST(count(*) FILTER (WHERE s.raw_temp <> t.temp_requirements) AS BIGINT) AS raw_mismatches,
       CAST(count(*) FILTER (WHERE s.std_temp <> t.temp_requirements) AS BIGINT) AS standardized_mismatches
FROM s JOIN t ON s.tid = t.tender_id
WHERE s.raw_temp IS NOT NULL AND t.temp_requirements IS NOT NULL
"""


def _duplicate_rule_sql(table: str, column: str, key: tuple[str, ...]) -> str:
    cols = ", ".join(key)
    return (f"SELECT {q(table)}, {q(column)}, 'duplicate', 'flag', CAST(count(*) AS BIGINT) FROM "
            f"(SELECT {cols} FROM {table} GROUP BY {cols} HAVING count(*) >= 2)")


def _violation_sql() -> str:
    parts = []
    for spec in T.SILVER_TABLES:
        row_sql = iter(rule_counts_sql(spec))
        for r in spec.rules:
            if r.is_row_rule:
                parts.append(next(row_sql))
            elif r.check == "duplicate":
                parts.append(_duplicate_rule_sql(spec.name, r.column, r.key))
            elif r.check == "mismatch":
                parts.append(
                    f"SELECT 'shipment', 'temp_requirements', 'mismatch', 'flag', raw_mismatches "
                    f"FROM ({DQ_CROSS_TABLE_CONSISTENCY_SQL})"
                )
    return "\nUNION ALL\n".join(parts)


DQ_VIOLATION_COUNTS_SQL = _violation_sql()


def _domain_sql() -> str:
    parts = []
    for table, cols in T.DOMAINS.items():
        for col, values in cols.items():
            allowed = ", ".join(q(v) for v in values)
            parts.append(
                f"SELECT {q(table)} AS table_name, {q(col)} AS column_name, {col} AS value, count(*) AS rows "
                f"FROM ({clean_select_sql(T.SPECS[table])}) WHERE {col} IS NOT NULL AND {col} NOT IN ({allowed}) "
                f"GROUP BY {col}"
            )
    return "\nUNION ALL\n".join(parts)


DQ_DOMAIN_CHECK_SQL = _domain_sql()

DRIVER_DISPATCH_LOAD_SQL = f"""
SELECT driver_id, count(*) AS dispatch_rows, count(DISTINCT shipment_id) AS shipments,
       count(DISTINCT truck_id) AS trucks
FROM ({SILVER_DISPATCH_SQL}) GROUP BY driver_id
"""

SHIPMENT_TYPE_CLASSIFICATION_SQL = f"""
WITH s AS (SELECT DISTINCT shipment_id FROM ({SILVER_SHIPMENT_SQL}) WHERE shipment_id IS NOT NULL),
     i AS (SELECT DISTINCT internal_shipment_id AS id FROM ({SILVER_INTERNAL_SHIPMENT_SQL})),
     b AS (SELECT DISTINCT brokered_shipment_id AS id FROM ({SILVER_BROKERED_SHIPMENT_SQL}))
SELECT s.shipment_id, i.id IS NOT NULL AS in_internal, b.id IS NOT NULL AS in_brokered,
       CASE WHEN i.id IS NOT NULL AND b.id IS NOT NULL THEN 'Both' WHEN i.id IS NOT NULL THEN 'Internal'
            WHEN b.id IS NOT NULL THEN 'Brokered' ELSE 'Neither' END AS shipment_type
FROM s LEFT JOIN i ON s.shipment_id = i.id LEFT JOIN b ON s.shipment_id = b.id
"""


def _latest_sql(spec, key: str) -> str:
    """Latest cleaned row per non-NULL key, with the key's first load_date."""
    order = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in spec.target_columns)
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY load_date DESC, "
        f"ingestion_timestamp DESC, {order}) AS rn, min(load_date) OVER (PARTITION BY {key}) AS first_load_date "
        f"FROM ({clean_select_sql(spec, keep=LANDING)}) WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


TENDERS_WITHOUT_SHIPMENT_SQL = f"""
SELECT t.tender_id, t.client_id FROM ({_latest_sql(T.TENDER, 'tender_id')}) t
WHERE t.tender_id NOT IN (SELECT tender_id FROM ({SILVER_SHIPMENT_SQL}) WHERE tender_id IS NOT NULL)
"""


def _scd1_sql(spec, key: str, surrogate: str, attrs: list[str]) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY first_load_date, {key}) AS BIGINT) AS {surrogate}, {key}, "
        f"{', '.join(attrs)}, first_load_date AS effective_date, CAST(NULL AS DATE) AS expiry_date, "
        f"TRUE AS is_current FROM ({_latest_sql(spec, key)})"
    )


DIM_DRIVER_SQL = _scd1_sql(T.DRIVER, "driver_id", "driver_key",
                           ["first_name", "last_name", "license_number", "license_expiry_date", "hos_status",
                            "availability", "city", "state"])
DIM_CLIENT_SQL = _scd1_sql(T.CLIENT, "client_id", "client_key",
                           ["company_name", "point_of_contact", "billing_address"])
DIM_CARRIER_SQL = _scd1_sql(T.THIRD_PARTY_CARRIER, "carrier_id", "carrier_key",
                            ["carrier_name", "point_of_contact", "compliance_status"])

_ADDRESS = r" *, *([^,]*?) *, *([A-Za-z]{2}) ([0-9]{5})$"

DIM_LOCATION_SQL = f"""
WITH c AS ({clean_select_sql(T.SHIPMENT, keep=LANDING)}),
p AS (SELECT pickup_point AS a, load_date FROM c UNION ALL SELECT delivery_point, load_date FROM c),
f AS (SELECT a, min(load_date) AS first_load_date FROM p WHERE a IS NOT NULL AND a <> '' GROUP BY a),
m AS (SELECT *, regexp_matches(a, '{_ADDRESS}') AND trim(regexp_extract(a, '{_ADDRESS}', 1)) <> '' AS ok FROM f)
SELECT CAST(row_number() OVER (ORDER BY first_load_date, a) AS BIGINT) AS location_key, a AS full_address,
       CASE WHEN ok THEN trim(regexp_extract(a, '{_ADDRESS}', 1)) END AS city,
       CASE WHEN ok THEN regexp_extract(a, '{_ADDRESS}', 2) END AS state,
       CASE WHEN ok THEN regexp_extract(a, '{_ADDRESS}', 3) END AS zip_code
FROM m
"""

def _day_latest_sql(spec, key: str, attrs: str) -> str:
    """Latest cleaned row per (key, load_date) among rows with a non-empty key."""
    order = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in spec.target_columns)
    return (
        f"SELECT {key} AS vid, load_date, {attrs} FROM (SELECT *, row_number() OVER (PARTITION BY {key}, load_date "
        f"ORDER BY ingestion_timestamp DESC, {order}) AS rn FROM ({clean_select_sql(spec, keep=LANDING)}) "
        f"WHERE {key} IS NOT NULL AND {key} <> '') WHERE rn = 1"
    )


_VEHICLE_ATTRS = ("vehicle_type", "vehicle_status", "registration_number", "engine_type", "current_mileage_k",
                  "trailer_type", "has_refrigeration", "capacity_lbs", "last_service_date", "next_service_date")

DIM_VEHICLE_SQL = f"""
WITH v AS ({_day_latest_sql(T.VEHICLE, 'vehicle_id',
    'vehicle_type, vehicle_status, registration_number, CAST(last_service_date AS DATE) AS last_service_date, '
    'CAST(next_service_date AS DATE) AS next_service_date')}),
t AS ({_day_latest_sql(T.TRUCKS, 'vehicle_id', 'engine_type, current_mileage_k')}),
r AS ({_day_latest_sql(T.TRAILERS, 'vehicle_id', 'trailer_type, has_refrigeration, capacity_lbs')}),
days AS (SELECT vid, load_date FROM v UNION SELECT vid, load_date FROM t UNION SELECT vid, load_date FROM r),
sv AS (SELECT d.vid, d.load_date AS d, v.vehicle_type, v.vehicle_status, v.registration_number,
              v.last_service_date, v.next_service_date, v.load_date AS vday
       FROM days d ASOF LEFT JOIN v ON d.vid = v.vid AND d.load_date >= v.load_date),
st AS (SELECT sv.*, t.load_date AS tday, t.engine_type, t.current_mileage_k
       FROM sv ASOF LEFT JOIN t ON sv.vid = t.vid AND sv.d >= t.load_date),
s AS (SELECT st.*, r.load_date AS rday, r.trailer_type, r.has_refrigeration, r.capacity_lbs
      FROM st ASOF LEFT JOIN r ON st.vid = r.vid AND st.d >= r.load_date WHERE st.vday IS NOT NULL),
c AS (SELECT *, lag(d) OVER w AS prev_d,
      {' AND '.join(f'{a} IS NOT DISTINCT FROM lag({a}) OVER w' for a in _VEHICLE_ATTRS)} AS same
      FROM s WINDOW w AS (PARTITION BY vid ORDER BY d)),
ver AS (SELECT * FROM c WHERE prev_d IS NULL OR NOT same)
SELECT CAST(row_number() OVER (ORDER BY d, vid) AS BIGINT) AS vehicle_key, vid AS vehicle_id,
       {', '.join(_VEHICLE_ATTRS)}, d AS effective_date, lead(d) OVER (PARTITION BY vid ORDER BY d) AS expiry_date,
       lead(d) OVER (PARTITION BY vid ORDER BY d) IS NULL AS is_current
FROM ver
"""


def _latest_values_sql(spec, key: str) -> str:
    return f"SELECT * EXCLUDE (first_load_date) FROM ({_latest_sql(spec, key)})"


_FACT_BASE = f"""
dd AS ({DIM_DRIVER_SQL}), dc AS ({DIM_CLIENT_SQL}), dca AS ({DIM_CARRIER_SQL}),
dl AS ({DIM_LOCATION_SQL}), dv AS ({DIM_VEHICLE_SQL}),
s AS ({_latest_values_sql(T.SHIPMENT, 'shipment_id')}),
i AS ({_latest_values_sql(T.INTERNAL_SHIPMENT, 'internal_shipment_id')}),
b AS ({_latest_values_sql(T.BROKERED_SHIPMENT, 'brokered_shipment_id')}),
t AS ({_latest_values_sql(T.TENDER, 'tender_id')}),
dsp AS (SELECT shipment_id, driver_id, truck_id, trailer_id FROM ({SILVER_DISPATCH_SQL}) WHERE shipment_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY driver_id NULLS FIRST, truck_id NULLS FIRST,
                                   trailer_id NULLS FIRST) = 1),
res AS (
  SELECT s.shipment_id, s.tender_id, s.delivery_status, s.temp_requirements, s.distance_miles, s.delivery_date,
         s.pickup_point, s.delivery_point,
         i.internal_shipment_id IS NOT NULL AS is_int, b.brokered_shipment_id IS NOT NULL AS is_bro,
         t.weight_lbs, t.expected_delivery_date, dc.client_key, dd.driver_key, dv.vehicle_key, dca.carrier_key,
         i.fuel_cost_usd, b.rate_usd, b.profit_margin_usd, dsp.trailer_id,
         pl.location_key AS pickup_location_key, dl2.location_key AS delivery_location_key
  FROM s LEFT JOIN i ON s.shipment_id = i.internal_shipment_id
  LEFT JOIN b ON s.shipment_id = b.brokered_shipment_id
  LEFT JOIN t ON s.tender_id = t.tender_id
  LEFT JOIN dc ON t.client_id = dc.client_id
  LEFT JOIN dsp ON s.shipment_id = dsp.shipment_id
  LEFT JOIN dd ON dsp.driver_id = dd.driver_id
  LEFT JOIN (SELECT vehicle_id, vehicle_key FROM dv WHERE is_current) dv ON dsp.truck_id = dv.vehicle_id
  LEFT JOIN dca ON b.carrier_id = dca.carrier_id
  LEFT JOIN dl pl ON s.pickup_point = pl.full_address
  LEFT JOIN dl dl2 ON s.delivery_point = dl2.full_address),
cls AS (
  SELECT *, CASE WHEN is_int AND is_bro THEN 'both_types' WHEN NOT is_int AND NOT is_bro THEN 'no_type'
                 WHEN client_key IS NULL THEN 'no_client' WHEN pickup_location_key IS NULL THEN 'no_pickup_location'
                 WHEN delivery_location_key IS NULL THEN 'no_delivery_location'
                 WHEN delivery_date IS NULL THEN 'no_delivery_date' END AS reason
  FROM res),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY shipment_id) AS BIGINT) AS shipment_key, driver_key, vehicle_key,
         client_key, carrier_key, pickup_location_key, delivery_location_key,
         CAST(strftime(delivery_date, '%Y%m%d') AS INTEGER) AS delivery_date_key, shipment_id, tender_id,
         CASE WHEN is_int THEN 'Internal' ELSE 'Brokered' END AS shipment_type, delivery_status, temp_requirements,
         distance_miles, weight_lbs, fuel_cost_usd, rate_usd, profit_margin_usd,
         TIMESTAMP '2026-02-15 00:00:00' AS etl_load_timestamp
  FROM cls WHERE reason IS NULL)
"""

FACT_SHIPMENTS_SQL = f"WITH {_FACT_BASE} SELECT * FROM fact"

FACT_SHIPMENT_REJECTS_SQL = f"WITH {_FACT_BASE} SELECT shipment_id, reason FROM cls WHERE reason IS NOT NULL"

CLIENT_MONTHLY_VOLUME_SQL = f"""WITH {_FACT_BASE}
SELECT dc.client_id, CAST(date_trunc('month', strptime(CAST(delivery_date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
       count(*) AS shipments, CAST(sum(weight_lbs) AS DECIMAL(20,2)) AS total_weight_lbs,
       CAST(sum(distance_miles) AS DECIMAL(20,2)) AS total_distance_miles
FROM fact JOIN dc USING (client_key) GROUP BY 1, 2
"""

CARRIER_MARGIN_REPORT_SQL = f"""WITH {_FACT_BASE},
g AS (SELECT dca.carrier_id, count(*) AS shipments, CAST(sum(rate_usd) AS DECIMAL(20,2)) AS total_rate_usd,
             CAST(sum(profit_margin_usd) AS DECIMAL(20,2)) AS total_margin_usd,
             count(*) FILTER (WHERE profit_margin_usd < 0) AS negative_margin_shipments
      FROM fact JOIN dca USING (carrier_key) WHERE shipment_type = 'Brokered' GROUP BY 1)
SELECT *, CASE WHEN total_rate_usd <> 0 THEN CAST(total_margin_usd AS DOUBLE) / CAST(total_rate_usd AS DOUBLE) END
       AS margin_ratio FROM g
"""

NON_COMPLIANT_DRIVER_DISPATCH_SQL = f"""WITH {_FACT_BASE}
SELECT shipment_id, dd.driver_id, delivery_date_key FROM fact JOIN dd USING (driver_key)
WHERE dd.hos_status = 'Non-Compliant'
"""

EXPIRED_LICENSE_DISPATCH_SQL = f"""WITH {_FACT_BASE}
SELECT shipment_id, dd.driver_id, dd.license_expiry_date,
       CAST(strptime(CAST(delivery_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS delivery_date
FROM fact JOIN dd USING (driver_key)
WHERE dd.license_expiry_date IS NOT NULL
  AND dd.license_expiry_date < CAST(strptime(CAST(delivery_date_key AS VARCHAR), '%Y%m%d') AS DATE)
"""

TOP_CLIENTS_BY_WEIGHT_SQL = f"""WITH {_FACT_BASE},
g AS (SELECT dc.client_id, CAST(sum(weight_lbs) AS DECIMAL(20,2)) AS total_weight_lbs
      FROM fact JOIN dc USING (client_key) GROUP BY 1 HAVING sum(weight_lbs) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_weight_lbs DESC, g.client_id) AS INTEGER) AS rank, g.client_id,
       dc.company_name, total_weight_lbs
FROM g LEFT JOIN dc ON g.client_id = dc.client_id
ORDER BY total_weight_lbs DESC, g.client_id LIMIT 10
"""

VEHICLE_STATE_AS_OF_SQL = f"""WITH dv AS ({DIM_VEHICLE_SQL})
SELECT vehicle_key, vehicle_id, vehicle_type, vehicle_status, current_mileage_k, has_refrigeration FROM dv
WHERE effective_date <= DATE '2025-07-01' AND (expiry_date IS NULL OR expiry_date > DATE '2025-07-01')
"""

_SERVICE_BASE = f"""
dv AS ({DIM_VEHICLE_SQL}),
se AS ({_latest_values_sql(T.SERVICE_EVENT, 'service_event_id')}),
dvs AS (SELECT CAST(row_number() OVER (ORDER BY se.service_event_id) AS BIGINT) AS service_key, cur.vehicle_key,
               se.service_event_id, se.service_date, se.service_type, se.event_description, se.outcome,
               se.mechanic_cost_usd
        FROM se JOIN (SELECT vehicle_id, vehicle_key FROM dv WHERE is_current) cur ON se.vehicle_id = cur.vehicle_id)
"""

DIM_VEHICLE_SERVICE_SQL = f"WITH {_SERVICE_BASE} SELECT * FROM dvs"

FLEET_SERVICE_COST_SQL = f"""WITH {_SERVICE_BASE}
SELECT dv.vehicle_id, dvs.service_type, count(*) AS events, CAST(sum(mechanic_cost_usd) AS DECIMAL(20,2)) AS total_cost_usd
FROM dvs JOIN dv USING (vehicle_key) GROUP BY 1, 2
"""

SERVICE_SUMMARY_SQL = f"""WITH {_SERVICE_BASE},
ev AS (SELECT dv.vehicle_id, max(CAST(service_date AS DATE)) AS last_event, count(*) AS n
       FROM dvs JOIN dv USING (vehicle_key) GROUP BY 1)
SELECT c.vehicle_id,
       CASE WHEN c.last_service_date IS NULL THEN ev.last_event WHEN ev.last_event IS NULL THEN c.last_service_date
            ELSE greatest(c.last_service_date, ev.last_event) END AS last_service_date,
       c.next_service_date, CAST(coalesce(ev.n, 0) AS BIGINT) AS service_events
FROM (SELECT * FROM dv WHERE is_current) c LEFT JOIN ev ON c.vehicle_id = ev.vehicle_id
"""

VEHICLE_STATUS_TRANSITIONS_SQL = f"""WITH dv AS ({DIM_VEHICLE_SQL}),
p AS (SELECT vehicle_id, effective_date, lag(vehicle_status) OVER w AS from_status, vehicle_status AS to_status,
             lag(effective_date) OVER w AS prev FROM dv WINDOW w AS (PARTITION BY vehicle_id ORDER BY effective_date))
SELECT from_status, to_status, CAST(date_trunc('month', effective_date) AS DATE) AS month, count(*) AS transitions
FROM p WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2, 3
"""

_KEY_DATE = "CAST(strptime(CAST(delivery_date_key AS VARCHAR), '%Y%m%d') AS DATE)"

LANE_VOLUME_SQL = f"""WITH {_FACT_BASE}
SELECT upper(p.city) AS pickup_city, upper(p.state) AS pickup_state, upper(d.city) AS delivery_city,
       upper(d.state) AS delivery_state, count(*) AS shipments, avg(CAST(distance_miles AS DOUBLE)) AS avg_distance_miles
FROM fact JOIN dl p ON fact.pickup_location_key = p.location_key JOIN dl d ON fact.delivery_location_key = d.location_key
WHERE p.city IS NOT NULL AND p.state IS NOT NULL AND d.city IS NOT NULL AND d.state IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

FUEL_COST_PER_MILE_SQL = f"""WITH {_FACT_BASE},
g AS (SELECT CAST(date_trunc('month', {_KEY_DATE}) AS DATE) AS month, count(*) AS shipments,
             CAST(sum(fuel_cost_usd) AS DECIMAL(20,2)) AS total_fuel_usd,
             CAST(sum(distance_miles) AS DECIMAL(20,2)) AS total_miles
      FROM fact WHERE shipment_type = 'Internal' AND fuel_cost_usd IS NOT NULL AND distance_miles > 0 GROUP BY 1)
SELECT *, CAST(total_fuel_usd AS DOUBLE) / CAST(total_miles AS DOUBLE) AS cost_per_mile FROM g
"""

NON_COMPLIANT_CARRIER_LOADS_SQL = f"""WITH {_FACT_BASE}
SELECT dca.carrier_id, dca.carrier_name, count(*) AS shipments, CAST(sum(rate_usd) AS DECIMAL(20,2)) AS total_rate_usd
FROM fact JOIN dca USING (carrier_key) WHERE dca.compliance_status = 'Non-Compliant' GROUP BY 1, 2
"""

REFRIGERATION_MISMATCH_SQL = f"""WITH {_FACT_BASE}
SELECT cls.shipment_id, cls.temp_requirements, cls.trailer_id
FROM cls LEFT JOIN (SELECT vehicle_id, has_refrigeration FROM dv WHERE is_current) cur ON cls.trailer_id = cur.vehicle_id
WHERE cls.reason IS NULL AND cls.is_int AND NOT cls.is_bro
  AND cls.temp_requirements IN ('Frozen', 'Deep Frozen', 'Controlled Cool')
  AND cur.has_refrigeration IS NOT TRUE
"""

ON_TIME_DELIVERY_SQL = f"""WITH {_FACT_BASE},
g AS (SELECT dc.client_id, count(*) AS delivered,
             count(*) FILTER (WHERE CAST(strptime(CAST(f.delivery_date_key AS VARCHAR), '%Y%m%d') AS DATE)
                                    <= CAST(c.expected_delivery_date AS DATE)) AS on_time
      FROM fact f JOIN cls c USING (shipment_id) JOIN dc ON f.client_key = dc.client_key
      WHERE f.delivery_status = 'Delivered' AND c.expected_delivery_date IS NOT NULL GROUP BY 1)
SELECT client_id, delivered, on_time, on_time / delivered AS on_time_rate FROM g
"""

BRONZE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {q(s.name)} AS feed, load_date, source_filename, count(*) AS rows, min(ingestion_timestamp) AS "
    f"first_ingested, max(ingestion_timestamp) AS last_ingested FROM {s.name} GROUP BY load_date, source_filename"
    for s in T.SILVER_TABLES
)

_SILVER_FKS = (
    ("trucks", "vehicle_id", "vehicle", "vehicle_id"), ("trailers", "vehicle_id", "vehicle", "vehicle_id"),
    ("service_event", "vehicle_id", "vehicle", "vehicle_id"), ("tender", "client_id", "client", "client_id"),
    ("shipment", "tender_id", "tender", "tender_id"), ("shipment", "assigned_driver_id", "driver", "driver_id"),
    ("dispatch", "driver_id", "driver", "driver_id"),
    ("internal_shipment", "internal_shipment_id", "shipment", "shipment_id"),
    ("brokered_shipment", "brokered_shipment_id", "shipment", "shipment_id"),
    ("brokered_shipment", "carrier_id", "third_party_carrier", "carrier_id"),
    ("dispatch", "shipment_id", "internal_shipment", "internal_shipment_id"),
    ("dispatch", "truck_id", "trucks", "truck_id"), ("dispatch", "trailer_id", "trailers", "trailer_id"),
)

CHECK_SILVER_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT {q(c + '.' + cc)} AS child, {q(p + '.' + pc)} AS parent, CAST(x.{cc} AS VARCHAR) AS value, "
    f"count(*) AS rows FROM ({clean_select_sql(T.SPECS[c])}) x "
    f"WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM ({clean_select_sql(T.SPECS[p])}) "
    f"WHERE {pc} IS NOT NULL) GROUP BY x.{cc}"
    for c, cc, p, pc in _SILVER_FKS
)


SERVICE_HISTORY_SQL = f"""WITH {_SERVICE_BASE},
w AS (SELECT dvs.*, dv.vehicle_id FROM dvs JOIN dv USING (vehicle_key)),
top AS (SELECT vehicle_id FROM w GROUP BY vehicle_id ORDER BY count(*) DESC, vehicle_id LIMIT 1)
SELECT vehicle_id, service_key, vehicle_key, service_event_id, service_date, service_type, event_description,
       outcome, mechanic_cost_usd FROM w WHERE vehicle_id IN (SELECT vehicle_id FROM top)
"""

TRAILER_CROSS_CHECK_SQL = f"""WITH dv AS ({DIM_VEHICLE_SQL}),
d AS (SELECT trailer_id, count(*) AS dispatch_rows FROM ({SILVER_DISPATCH_SQL}) WHERE trailer_id IS NOT NULL
      GROUP BY trailer_id)
SELECT d.trailer_id, d.dispatch_rows, cur.vehicle_type AS found_as
FROM d LEFT JOIN (SELECT vehicle_id, vehicle_type FROM dv WHERE is_current) cur ON d.trailer_id = cur.vehicle_id
WHERE cur.vehicle_type IS DISTINCT FROM 'Trailer'
"""


def _cast_failures_sql() -> str:
    parts = []
    for spec in T.SILVER_TABLES:
        for c in spec.columns:
            if c.rule in ("int", "dec", "ts", "date", "boolean"):
                parts.append(
                    f"SELECT {q(spec.name)} AS table_name, {q(c.target)} AS column_name, {q(c.source)} AS source_column, "
                    f"count(*) FILTER (WHERE {c.source} IS NOT NULL) AS non_null, "
                    f"count(*) FILTER (WHERE {c.source} IS NOT NULL AND ({column_sql(c)}) IS NULL) AS failures "
                    f"FROM {spec.name} WHERE {kept_sql(spec)}"
                )
    return "\nUNION ALL\n".join(parts)


DQ_CAST_FAILURES_SQL = _cast_failures_sql()

RECONCILE_SUMMARY_SQL = "SELECT CAST(count(*) AS BIGINT) AS tables, CAST(count(*) FILTER (WHERE b = k) AS BIGINT) " \
    "AS passed, CAST(count(*) FILTER (WHERE b <> k) AS BIGINT) AS failed FROM (" + "\nUNION ALL\n".join(
        f"SELECT count(*) AS b, count(*) FILTER (WHERE {kept_sql(s)}) AS k FROM {s.name}" for s in T.SILVER_TABLES
    ) + ")"

DATA_DICTIONARY_INDEX_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, {q(s.name)} AS table_name, "
    f"count(*) FILTER (WHERE {kept_sql(s)}) AS rows, CAST({len(s.columns)} AS INTEGER) AS columns, "
    f"CAST({len(s.columns)} AS INTEGER) AS nullable_columns, CAST(0 AS INTEGER) AS non_nullable_columns "
    f"FROM {s.name}"
    for i, s in enumerate(T.SILVER_TABLES)
)

DATA_DICTIONARY_RELATIONSHIPS_SQL = "WITH v AS (" + "\nUNION\n".join(
    f"SELECT {q(s.name)} AS tab, {q(f'{s.name}.{c.target}')} AS col, {q(c.data_type)} AS kind, CAST({c.target} AS VARCHAR) AS val "
    f"FROM ({clean_select_sql(s)}) WHERE CAST({c.target} AS VARCHAR) <> ''"
    for s in T.SILVER_TABLES for c in s.columns if c.data_type in ("int", "string")
) + """), n AS (SELECT col, count(*) AS child_values FROM v GROUP BY col)
SELECT a.col AS child, b.col AS parent, any_value(child_values) AS child_values, count(*) AS shared_values,
       count(*) / any_value(child_values) AS coverage
FROM v a JOIN v b ON a.kind = b.kind AND a.val = b.val AND a.tab <> b.tab JOIN n ON n.col = a.col
GROUP BY a.col, b.col
"""


SERVICE_VEHICLE_VERSION_SQL = f"""WITH {_SERVICE_BASE},
e AS (SELECT dvs.service_event_id, dv.vehicle_id, dvs.service_date, dvs.vehicle_key AS current_vehicle_key
      FROM dvs JOIN dv USING (vehicle_key))
SELECT e.service_event_id, e.vehicle_id, e.service_date, v.vehicle_key AS version_key,
       v.vehicle_status AS status_at_service, e.current_vehicle_key
FROM e LEFT JOIN dv v ON e.vehicle_id = v.vehicle_id AND v.effective_date <= CAST(e.service_date AS DATE)
     AND (v.expiry_date IS NULL OR CAST(e.service_date AS DATE) < v.expiry_date)
"""


def _not_null_length_sql() -> str:
    from lakeprep.freight.warehouse import GOLD_NOT_NULL, GOLD_TEXT_LIMITS

    sources = {"dim_date": "dd_date", "dim_driver": "dd", "dim_vehicle": "dv", "dim_vehicle_service": "dvs",
               "dim_client": "dc", "dim_carrier": "dca", "dim_location": "dl", "fact_shipments": "fact"}
    parts = []
    for table, alias in sources.items():
        nn, limits = GOLD_NOT_NULL[table], GOLD_TEXT_LIMITS[table]
        for col in dict.fromkeys([*nn, *limits]):
            nulls = f"count(*) FILTER (WHERE {col} IS NULL)" if col in nn else "0"
            long = f"count(*) FILTER (WHERE length({col}) > {limits[col]})" if col in limits else "0"
            parts.append(f"SELECT {q(table)} AS table_name, {q(col)} AS column_name, CAST({nulls} AS BIGINT) AS nulls, "
                         f"CAST({long} AS BIGINT) AS too_long FROM {alias}")
    calendar = ("SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, "
                "day(d) AS day, month(d) AS month, strftime(d, '%B') AS month_name, quarter(d) AS quarter, "
                "year(d) AS year, strftime(d, '%A') AS weekday_name, isodow(d) >= 6 AS is_weekend "
                "FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)")
    return f"WITH {_FACT_BASE}, {_SERVICE_BASE.replace('dv AS (', 'dv_unused AS (', 1)}, dd_date AS ({calendar})\n" + \
        "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_AND_LENGTH_SQL = _not_null_length_sql()


def _gold_fk_sql() -> str:
    from lakeprep.freight.warehouse import GOLD_FOREIGN_KEYS

    alias = {"fact_shipments": "fact", "dim_driver": "dd", "dim_vehicle": "dv", "dim_client": "dc",
             "dim_carrier": "dca", "dim_location": "dl", "dim_date": "dd_date", "dim_vehicle_service": "dvs"}
    calendar = "SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key FROM " \
               "range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)"
    parts = [
        f"SELECT {q(name)} AS fk, CAST(count(*) AS BIGINT) AS orphan_rows FROM {alias[child]} c "
        f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {alias[parent]})"
        for name, child, col, parent, key in GOLD_FOREIGN_KEYS
    ]
    return f"WITH {_FACT_BASE}, {_SERVICE_BASE.replace('dv AS (', 'dv_unused AS (', 1)}, dd_date AS ({calendar})\n" + \
        "\nUNION ALL\n".join(parts)


CHECK_GOLD_FOREIGN_KEYS_SQL = _gold_fk_sql()

UNKNOWN_MEMBERS_SQL = f"""WITH {_FACT_BASE}
SELECT 'driver_key' AS key_column, 'dim_driver' AS dimension, CAST(count(*) FILTER (WHERE driver_key IS NULL) AS BIGINT)
       AS unknown_rows FROM fact
UNION ALL SELECT 'vehicle_key', 'dim_vehicle', CAST(count(*) FILTER (WHERE vehicle_key IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'carrier_key', 'dim_carrier', CAST(count(*) FILTER (WHERE carrier_key IS NULL) AS BIGINT) FROM fact
"""


# Job name -> reference SQL.
REFERENCE_SQL = {
    "silver_vehicle": SILVER_VEHICLE_SQL,
    "silver_trucks": SILVER_TRUCKS_SQL,
    "silver_trailers": SILVER_TRAILERS_SQL,
    "silver_service_event": SILVER_SERVICE_EVENT_SQL,
    "silver_driver": SILVER_DRIVER_SQL,
    "silver_client": SILVER_CLIENT_SQL,
    "silver_third_party_carrier": SILVER_THIRD_PARTY_CARRIER_SQL,
    "silver_tender": SILVER_TENDER_SQL,
    "silver_shipment": SILVER_SHIPMENT_SQL,
    "silver_internal_shipment": SILVER_INTERNAL_SHIPMENT_SQL,
    "silver_brokered_shipment": SILVER_BROKERED_SHIPMENT_SQL,
    "silver_dispatch": SILVER_DISPATCH_SQL,
    "dq_duplicate_key": DQ_DUPLICATE_KEY_SQL,
    "dq_duplicate_composite_key": DQ_DUPLICATE_COMPOSITE_KEY_SQL,
    "dq_cross_table_consistency": DQ_CROSS_TABLE_CONSISTENCY_SQL,
    "dq_violation_counts": DQ_VIOLATION_COUNTS_SQL,
    "dq_domain_check": DQ_DOMAIN_CHECK_SQL,
    "driver_dispatch_load": DRIVER_DISPATCH_LOAD_SQL,
    "shipment_type_classification": SHIPMENT_TYPE_CLASSIFICATION_SQL,
    "tenders_without_shipment": TENDERS_WITHOUT_SHIPMENT_SQL,
    "dim_driver": DIM_DRIVER_SQL,
    "dim_client": DIM_CLIENT_SQL,
    "dim_carrier": DIM_CARRIER_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_vehicle": DIM_VEHICLE_SQL,
    "fact_shipments": FACT_SHIPMENTS_SQL,
    "fact_shipment_rejects": FACT_SHIPMENT_REJECTS_SQL,
    "client_monthly_volume": CLIENT_MONTHLY_VOLUME_SQL,
    "carrier_margin_report": CARRIER_MARGIN_REPORT_SQL,
    "non_compliant_driver_dispatch": NON_COMPLIANT_DRIVER_DISPATCH_SQL,
    "expired_license_dispatch": EXPIRED_LICENSE_DISPATCH_SQL,
    "top_clients_by_weight": TOP_CLIENTS_BY_WEIGHT_SQL,
    "vehicle_state_as_of": VEHICLE_STATE_AS_OF_SQL,
    "dim_vehicle_service": DIM_VEHICLE_SERVICE_SQL,
    "fleet_service_cost": FLEET_SERVICE_COST_SQL,
    "service_summary": SERVICE_SUMMARY_SQL,
    "vehicle_status_transitions": VEHICLE_STATUS_TRANSITIONS_SQL,
    "lane_volume": LANE_VOLUME_SQL,
    "fuel_cost_per_mile": FUEL_COST_PER_MILE_SQL,
    "non_compliant_carrier_loads": NON_COMPLIANT_CARRIER_LOADS_SQL,
    "refrigeration_mismatch": REFRIGERATION_MISMATCH_SQL,
    "on_time_delivery": ON_TIME_DELIVERY_SQL,
    "bronze_row_counts": BRONZE_ROW_COUNTS_SQL,
    "check_silver_foreign_keys": CHECK_SILVER_FOREIGN_KEYS_SQL,
    "service_history": SERVICE_HISTORY_SQL,
    "trailer_cross_check": TRAILER_CROSS_CHECK_SQL,
    "dq_cast_failures": DQ_CAST_FAILURES_SQL,
    "reconcile_summary": RECONCILE_SUMMARY_SQL,
    "service_vehicle_version": SERVICE_VEHICLE_VERSION_SQL,
    "check_not_null_and_length": CHECK_NOT_NULL_AND_LENGTH_SQL,
    "check_gold_foreign_keys": CHECK_GOLD_FOREIGN_KEYS_SQL,
    "unknown_members": UNKNOWN_MEMBERS_SQL,
}
