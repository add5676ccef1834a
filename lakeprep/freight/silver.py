"""Raw-to-Silver jobs of the freight feeds.

``cleaned`` gives the lazily cleaned rows of one feed; ``run_silver`` writes Silver
tables with their data-quality report, quarantine and reconciliation log. The
per-table functions such as :func:`silver_vehicle` take ``(spark, raw_dir)`` and
return the written table read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.cleaning import standardize
from lakeprep.operators import conform as K
from lakeprep.operators.reconcile import reconcile_summary, reconciliation_log
from lakeprep.sources.store import read_raw, source_state
from lakeprep.sources.tables import default_warehouse, read_current, run_each, write_and_read, write_version
from lakeprep.freight.silver_tables import SHIPMENT, SILVER_TABLES, SPECS, TEMPERATURE

LANDING = ("load_date", "ingestion_timestamp", "source_filename")

_log = logging.getLogger(__name__)


def raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_raw(spark, raw_dir, name)


def cleaned(spark: SparkSession, raw_dir: str, name: str, keep: Sequence[str] = LANDING) -> DataFrame:
    """Cleaned rows of one feed (its Silver rules applied), with landing columns kept."""
    return K.conform(raw_table(spark, raw_dir, name), SPECS[name], keep)


def silver_frame(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """The Silver table of one feed as a lazy plan, without landing columns."""
    return K.conform(raw_table(spark, raw_dir, name), SPECS[name])


def temperature_mismatches(shipment_raw: DataFrame, silver_tender: DataFrame) -> DataFrame:
    """One row ``(raw_mismatches, standardized_mismatches)``.

    Shipment rows that pass the distance rule are paired with every Silver tender
    row of the same tender id. Both sides are first reduced to counts per
    ``(tender_id, value)``, so a tender id repeated many times on both sides costs
    a product of two counts rather than a product of rows.
    """
    kept = shipment_raw.filter(SHIPMENT.survives_before(2))
    ship = (
        kept.select(
            K.ColumnSpec("tender_id", "tender_id", "int").expression(F.col("tender_id")).alias("tender_id"),
            F.col("temp_requirements").alias("raw_temp"),
            standardize("temp_requirements", TEMPERATURE).alias("std_temp"),
        )
        .filter(F.col("tender_id").isNotNull() & F.col("raw_temp").isNotNull())
        .groupBy("tender_id", "raw_temp", "std_temp")
        .agg(F.count(F.lit(1)).alias("n_ship"))
    )
    tend = (
        silver_tender.filter(F.col("tender_id").isNotNull() & F.col("temp_requirements").isNotNull())
        .groupBy("tender_id", F.col("temp_requirements").alias("tender_temp"))
        .agg(F.count(F.lit(1)).alias("n_tender"))
    )
    pairs = ship.join(tend, "tender_id").select(
        (F.col("n_ship") * F.col("n_tender")).alias("pairs"),
        (F.col("raw_temp") != F.col("tender_temp")).alias("raw_diff"),
        (F.col("std_temp") != F.col("tender_temp")).alias("std_diff"),
    )
    return pairs.agg(
        F.coalesce(F.sum(F.when(F.col("raw_diff"), F.col("pairs"))), F.lit(0)).cast("long").alias("raw_mismatches"),
        F.coalesce(F.sum(F.when(F.col("std_diff"), F.col("pairs"))), F.lit(0)).cast("long").alias(
            "standardized_mismatches"
        ),
    )


def violations(spark: SparkSession, raw_dir: str, name: str, silver_tender: DataFrame | None = None) -> DataFrame:
    """The data-quality report of one feed (lazy)."""
    spec = SPECS[name]
    raw = raw_table(spark, raw_dir, name)
    extra = {}
    for i, r in enumerate(spec.rules):
        if r.check == "mismatch":
            tender = silver_tender if silver_tender is not None else silver_frame(spark, raw_dir, "tender")
            extra[i] = temperature_mismatches(raw, tender).select(F.col("raw_mismatches").alias("violations"))
    return K.violation_counts(raw, spec, extra)


def all_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The report of all 24 rules of the twelve feeds, as one table."""
    tender = silver_frame(spark, raw_dir, "tender")
    return reduce(DataFrame.unionByName, [violations(spark, raw_dir, s.name, tender) for s in SILVER_TABLES])


def all_rejected(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw row dropped by a Silver rule, under the first rule that dropped it."""
    return reduce(
        DataFrame.unionByName,
        [K.rejected_rows(raw_table(spark, raw_dir, s.name), s) for s in SILVER_TABLES if s.drop_rules()],
    )


@dataclass
class SilverResult:
    table: str
    path: str
    bronze_count: int
    silver_count: int
    rule_counts: dict


def _write_one(spark: SparkSession, raw: DataFrame, spec: K.TableSpec, table_root: str) -> SilverResult:
    """Clean and write one table in a single pass over the raw rows.

    The raw count, the kept count and every row-rule count are observed by the
    write job itself, so the raw feed is scanned once. The written count is the
    kept count: a write commits all of its tasks or none.
    """
    metrics = Observation(f"rules_{spec.name}")
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(spec.kept()).alias("kept")]
    for i, r in enumerate(spec.rules):
        if r.is_row_rule:
            aggs.append(F.count_if(r.violated() & spec.survives_before(r.stage)).alias(f"r{i}"))
    path = write_version(K.conform(raw.observe(metrics, *aggs), spec), table_root)
    counts = metrics.get
    return SilverResult(spec.name, path, int(counts["rows"]), int(counts["kept"]), counts)


def _with_other_tables(df: DataFrame, root: str, names: Sequence[str]) -> DataFrame:
    """``df`` and what the current version at ``root`` says about tables not in ``names``."""
    before = read_current(df.sparkSession, root)
    return df if before is None else df.unionByName(before.filter(~F.col("table_name").isin(*names)).select(*df.columns))


def run_silver(
    spark: SparkSession,
    raw_dir: str,
    warehouse: str,
    tables: Sequence[str] | None = None,
    logged_at: dt.datetime | None = None,
    quarantine: bool = True,
) -> DataFrame:
    """Build Silver tables from the raw feeds and return the reconciliation log.

    Tables are written a few at a time, shipment after tender (its temperature
    check reads the written Silver tender). Alongside Silver the job
    writes the data-quality report (``_dq/violations``), the quarantine of dropped
    rows (``_dq/rejected``, partitioned by table) and the reconciliation log as
    JSON lines (``_dq/reconciliation``). A run of some tables renews their entries in
    these and keeps those of the others; it returns its own. A failing table never stops the run; a
    rerun writes new versions and leaves earlier complete ones untouched.
    """
    names = list(tables) if tables else [s.name for s in SILVER_TABLES]
    logged_at = logged_at or dt.datetime.now().replace(microsecond=0)
    specs = [s for s in SILVER_TABLES if s.name in names]
    # Shipment's temperature check reads the written Silver tender, so it goes last.
    first = [s for s in specs if s.name != "shipment"]
    later = [s for s in specs if s.name == "shipment"]

    def write(spec: K.TableSpec) -> SilverResult:
        try:
            return _write_one(spark, raw_table(spark, raw_dir, spec.name), spec, f"{warehouse}/silver/{spec.name}")
        except Exception as err:  # one failing table is logged as FAIL and never stops the run
            _log.error("Silver table %s failed: %s", spec.name, err)
            try:
                bronze = raw_table(spark, raw_dir, spec.name).count()
            except Exception:
                bronze = 0
            return SilverResult(spec.name, "", bronze, 0, {})

    done = {r.table: r for r in run_each(write, first) + run_each(write, later)}
    results = [done[s.name] for s in specs]
    reports: list[DataFrame] = []
    rejected: list[DataFrame] = []
    for spec in specs:
        res = done[spec.name]
        if not res.path:
            continue
        raw = raw_table(spark, raw_dir, spec.name)
        extra = {}
        for i, r in enumerate(spec.rules):
            if r.check == "mismatch":
                tender = read_current(spark, f"{warehouse}/silver/tender")
                if tender is None:
                    tender = silver_frame(spark, raw_dir, "tender")
                extra[i] = temperature_mismatches(raw, tender).select(F.col("raw_mismatches").alias("violations"))
        rows = []
        for i, r in enumerate(spec.rules):
            if r.is_row_rule:
                rows.append((spec.name, r.column, r.check_name, r.action, int(res.rule_counts[f"r{i}"])))
        if rows:
            reports.append(spark.createDataFrame(rows, "table_name string, column_name string, "
                                                 "check_name string, action string, violations long"))
        for i, r in enumerate(spec.rules):
            if not r.is_row_rule:
                one = K.TableSpec(spec.name, spec.source_columns, spec.columns, (r,))
                reports.append(K.violation_counts(raw, one, {0: extra[i]} if i in extra else None))
        if quarantine and spec.drop_rules():
            rejected.append(K.rejected_rows(raw, spec))
    if reports:
        root = f"{warehouse}/_dq/violations"
        write_version(_with_other_tables(reduce(DataFrame.unionByName, reports), root, names).coalesce(1), root)
    if rejected:
        root = f"{warehouse}/_dq/rejected"
        write_version(_with_other_tables(reduce(DataFrame.unionByName, rejected), root, names), root, ("table_name",))
    log = reconciliation_log(
        spark, [(r.table, r.bronze_count, r.silver_count, not r.path) for r in results], logged_at
    )
    root = f"{warehouse}/_dq/reconciliation_entries"
    entries = write_and_read(_with_other_tables(log, root, names).coalesce(1), root)
    entries.coalesce(1).write.mode("overwrite").json(f"{warehouse}/_dq/reconciliation")
    write_version(reconcile_summary(entries), f"{warehouse}/_dq/reconciliation_summary")
    return log


_BUILT: dict[tuple[str, str], str] = {}  # the state of the raw feeds that each Silver layer was built from


def stored_silver(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> dict[str, DataFrame]:
    """The Silver tables as stored; they are built first when one is missing or a raw feed has changed."""
    warehouse = warehouse or default_warehouse(spark, raw_dir)
    key, state = (spark.sparkContext.applicationId, warehouse), source_state(spark, raw_dir, SPECS)
    tables = {name: read_current(spark, f"{warehouse}/silver/{name}") for name in SPECS}
    if any(df is None for df in tables.values()) or _BUILT.get(key, state) != state:
        run_silver(spark, raw_dir, warehouse)
        tables = {name: read_current(spark, f"{warehouse}/silver/{name}") for name in SPECS}
    _BUILT[key] = state
    return tables


def silver_table(spark: SparkSession, raw_dir: str, name: str, warehouse: str | None = None) -> DataFrame:
    """Write one Silver table (with its report and log entry) and return it read back."""
    warehouse = warehouse or default_warehouse(spark, raw_dir)
    if name == "shipment" and read_current(spark, f"{warehouse}/silver/tender") is None:
        run_silver(spark, raw_dir, warehouse, ["tender"], quarantine=False)
    run_silver(spark, raw_dir, warehouse, [name], quarantine=False)
    return read_current(spark, f"{warehouse}/silver/{name}")


def silver_vehicle(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "vehicle")


def silver_trucks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "trucks")


def silver_trailers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "trailers")


def silver_service_event(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "service_event")


def silver_driver(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "driver")


def silver_client(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "client")


def silver_third_party_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "third_party_carrier")


def silver_tender(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "tender")


def silver_shipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "shipment")


def silver_internal_shipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "internal_shipment")


def silver_brokered_shipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "brokered_shipment")


def silver_dispatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_table(spark, raw_dir, "dispatch")


def silver_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild all twelve Silver tables and return the reconciliation log."""
    return run_silver(spark, raw_dir, default_warehouse(spark, raw_dir))
