"""Publishing the star: only rows that keep every declared constraint reach readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeprep.freight import publish, warehouse
from lakeprep.sources.store import Store


def _expected(tables: dict) -> dict:
    """(table, first column) -> (column, reason), worked out row by row."""
    links = {(child, column): (parent, key) for _, child, column, parent, key in warehouse.GOLD_FOREIGN_KEYS}
    broken, kept = {}, {}
    for name in sorted(tables, key=["dim_vehicle_service", "fact_shipments"].count):  # dimensions that others refer to first
        kept[name] = []
        for row in tables[name].collect():
            why = None
            for column, value in row.asDict().items():
                if value is None:
                    why = (column, "null") if column in warehouse.GOLD_NOT_NULL[name] else None
                elif len(str(value)) > warehouse.GOLD_TEXT_LIMITS[name].get(column, 10**6):
                    why = (column, "too_long")
                elif (name, column) in links:
                    parent, key = links[name, column]
                    why = None if any(value == p[key] for p in kept[parent]) else (column, "missing_parent")
                if why:
                    break
            if why:
                broken[name, row[0]] = why
            else:
                kept[name].append(row)
    return broken


@pytest.fixture(scope="module")
def star(spark, small_dir):
    """A small part of the star, with faults made up for the test."""
    tables = warehouse.star_for(spark, small_dir).tables()
    tables["fact_shipments"] = tables["fact_shipments"].filter("shipment_key <= 150") \
        .withColumn("tender_id", F.when(F.col("shipment_key") != 5, F.col("tender_id")))
    tables["dim_vehicle_service"] = tables["dim_vehicle_service"].filter("service_key <= 60")
    tables["dim_driver"] = tables["dim_driver"].withColumn("city", F.when(F.col("driver_key") % 3 == 0, F.repeat(F.lit("x"), 51)).otherwise(F.col("city")))
    tables["dim_vehicle"] = tables["dim_vehicle"].withColumn("effective_date", F.when(F.col("vehicle_key") % 4 != 0, F.col("effective_date")))
    return tables


def test_broken_rows_and_what_refers_to_them_are_held_back(spark, star, tmp_path):
    want = _expected(star)
    assert {why for _, why in want.values()} == {"null", "too_long", "missing_parent"}
    for _ in range(2):
        got = {(r[0], r[1]): (r[2], r[3]) for r in publish.publish_star(star, str(tmp_path)).collect()}
        assert got == want
    store = Store(spark, str(tmp_path))
    published = {name: store.read(name) for name in star}
    for name, rows in star.items():
        held = store.read(name + publish.QUARANTINE).drop("column_name", "reason")
        assert sorted(map(str, published[name].union(held).collect())) == sorted(map(str, rows.collect()))
    assert warehouse.gold_foreign_key_report(published).filter("orphan_rows > 0").isEmpty()
    assert warehouse.not_null_length_report(published).filter("nulls > 0 OR too_long > 0").isEmpty()
