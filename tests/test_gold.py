"""Invariants of the Silver and Gold jobs on the sf0.001 tables and the odd-row copy."""

from __future__ import annotations

import os
import tempfile
from dataclasses import fields

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakeprep.freight import gold as G
from lakeprep.freight import silver as S
from lakeprep.freight import warehouse as W
from lakeprep.freight.silver_tables import SILVER_TABLES
from lakeprep.operators import conform as K
from lakeprep.sources.tables import read_current

from helpers import data_root

FOLDERS = ["sf0.001", "odd"]
G_FEEDS = tuple(t.name for t in SILVER_TABLES)


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("name", FOLDERS)
def test_every_shipment_is_in_the_fact_or_rejected_once(spark, name):
    d = folder(name)
    star = W.star_for(spark, d)
    fact_ids = [r[0] for r in star.fact_shipments.select("shipment_id").collect()]
    reject_ids = [r[0] for r in star.fact_rejects.select("shipment_id").collect()]
    assert len(fact_ids) == len(set(fact_ids))
    assert len(reject_ids) == len(set(reject_ids))
    assert not set(fact_ids) & set(reject_ids)
    shipments = {r[0] for r in S.cleaned(spark, d, "shipment").select("shipment_id").collect() if r[0] is not None}
    assert set(fact_ids) | set(reject_ids) == shipments
    keys = sorted(r[0] for r in star.fact_shipments.select("shipment_key").collect())
    assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("name", FOLDERS)
def test_vehicle_versions_do_not_overlap(spark, name):
    dim = W.star_for(spark, folder(name)).dim_vehicle
    current = dim.filter("is_current").groupBy("vehicle_id").count()
    assert current.filter("count <> 1").count() == 0
    assert current.count() == dim.select("vehicle_id").distinct().count()
    w = Window.partitionBy("vehicle_id").orderBy("effective_date")
    gaps = dim.select("expiry_date", F.lead("effective_date").over(w).alias("next_start"))
    assert gaps.filter(~F.col("expiry_date").eqNullSafe(F.col("next_start"))).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_gold_keys_unique_and_foreign_keys_resolve(spark, name):
    tables = W.star_for(spark, folder(name)).tables()
    assert {r["fk"]: r["orphan_rows"] for r in W.gold_foreign_key_report(tables).collect()} == {
        fk[0]: 0 for fk in W.GOLD_FOREIGN_KEYS}
    gold = W.unique_key_report({s.name: S.silver_frame(spark, folder(name), s.name) for s in SILVER_TABLES}, tables)
    bad = gold.filter(F.col("table_name").startswith("dim_") | F.col("table_name").startswith("fact_")).filter(
        "duplicate_values > 0")
    assert bad.count() == 0


def test_silver_rerun_is_identical_and_reconciles(spark):
    d = folder("sf0.001")
    wh = tempfile.mkdtemp(prefix="lakeprep-silver-")
    log1 = {r["table_name"]: (r["bronze_count"], r["silver_count"]) for r in S.run_silver(spark, d, wh).collect()}
    first = {s.name: sorted(map(tuple, read_current(spark, f"{wh}/silver/{s.name}").collect()), key=repr)
             for s in SILVER_TABLES}
    log2 = {r["table_name"]: (r["bronze_count"], r["silver_count"]) for r in S.run_silver(spark, d, wh).collect()}
    assert log1 == log2
    for s in SILVER_TABLES:
        again = sorted(map(tuple, read_current(spark, f"{wh}/silver/{s.name}").collect()), key=repr)
        assert again == first[s.name]
        raw = S.raw_table(spark, d, s.name).count()
        rejected = K.rejected_rows(S.raw_table(spark, d, s.name), s).count() if s.drop_rules() else 0
        assert log1[s.name][0] == raw
        assert log1[s.name][1] + rejected == raw


def test_one_table_keeps_the_entries_of_the_others(spark, tmp_path):
    def written():
        log = spark.read.json(f"{tmp_path}/_dq/reconciliation").drop("logged_at")
        reports = [log] + [read_current(spark, f"{tmp_path}/_dq/{r}") for r in ("violations", "rejected")]
        return [sorted(map(tuple, df.collect()), key=repr) for df in reports]

    S.run_silver(spark, folder("sf0.001"), str(tmp_path), ["driver", "tender"])
    first = written()
    assert all(first)
    S.run_silver(spark, folder("sf0.001"), str(tmp_path), ["driver"])
    assert written() == first


def _filtered_copy(spark, src: str, before: str) -> str:
    out = tempfile.mkdtemp(prefix="lakeprep-early-")
    for s in SILVER_TABLES:
        S.raw_table(spark, src, s.name).filter(F.col("load_date") < before).write.parquet(f"{out}/{s.name}.parquet")
    return out


def test_unknown_members_map_absent_keys(spark):
    star = W.star_for(spark, folder("sf0.001"))
    root = tempfile.mkdtemp(prefix="lakeprep-unknown-")
    counts = {r["key_column"]: r["unknown_rows"] for r in W.write_unknown_members(star, root).collect()}
    star = G.Star(**{f.name: getattr(star, f.name) for f in fields(star)} | {
        t: read_current(spark, f"{root}/{t}") for t in star.tables()})
    fact = star.fact_shipments
    for k in ("driver_key", "vehicle_key", "carrier_key"):
        assert fact.filter(F.col(k).isNull()).count() == 0
        assert fact.filter(F.col(k) == -1).count() == counts[k]
    for dim, key in ((star.dim_driver, "driver_key"), (star.dim_vehicle, "vehicle_key"),
                     (star.dim_client, "client_key"), (star.dim_carrier, "carrier_key"),
                     (star.dim_location, "location_key")):
        assert dim.filter(F.col(key) == -1).count() == 1


def test_shipments_look_their_keys_up_without_carrying_addresses_along(spark):
    d = folder("sf0.001")
    feeds = G.cleaned_feeds(spark, d)
    resolved = G.resolve_shipments(feeds, W.star_for(spark, d).tables())
    assert not {"pickup_point", "delivery_point", "product_description"} & set(resolved.columns)
    want = W.star_for(spark, d).fact_shipments.select("shipment_id", "pickup_location_key", "delivery_location_key")
    assert sorted(want.collect()) == sorted(resolved.filter("reject_reason IS NULL").select(*want.columns).collect())


def test_large_shipment_joins_keep_all_partitions(spark, small_dir):
    star = W.star_for(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        resolved = G.resolve_shipments(G.cleaned_feeds(spark, small_dir), star.tables())
        parts = resolved.withColumn("part", F.spark_partition_id()).checkpoint().select("part").distinct().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
