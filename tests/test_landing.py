"""Landing feed files whose headers change, and days that arrive again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakeprep.sources.store import Store

CLOCK = dt.datetime(2026, 1, 1)


def test_merging_files_changes_nothing_for_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.range(400).selectExpr("id", "IF(id % 5 = 4, NULL, date_add(DATE'2025-01-01', CAST(id % 5 AS INT))) AS load_date")
    store.replace("rows", rows.repartition(9), "load_date")
    store.commit()
    before = set(Store(spark, str(tmp_path)).read("rows").inputFiles())
    store.merge_files("rows")
    assert set(Store(spark, str(tmp_path)).read("rows").inputFiles()) == before  # until the commit
    store.commit()
    merged = Store(spark, str(tmp_path))
    assert len(merged.read("rows").inputFiles()) < 5 < len(before)
    assert _same(merged.read("rows"), rows) and len(merged.unused("rows")) == 1
    for day in (dt.date(2025, 1, 2), None):
        assert _same(merged.read("rows", [day]), rows.filter(F.col("load_date").eqNullSafe(F.lit(day).cast("date"))))


def _same(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_merged_days_can_be_replaced_and_merged_again(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.range(60).selectExpr("id", "date_add(DATE'2025-01-01', CAST(id % 6 AS INT)) AS load_date")
    again = rows.filter("load_date = '2025-01-03'").withColumn("id", -F.col("id"))
    store.replace("rows", rows, "load_date")
    store.merge_files("rows")
    store.replace("rows", again, "load_date", [dt.date(2025, 1, 3), dt.date(2025, 1, 4)])
    want = rows.filter("load_date NOT IN ('2025-01-03', '2025-01-04')").union(again)
    assert _same(store.read("rows"), want)
    store.merge_files("rows")
    store.commit()
    assert _same(Store(spark, str(tmp_path)).read("rows"), want)
    store.replace("rows", rows.limit(0), "load_date", [dt.date(2025, 1, d) for d in range(1, 7)])
    assert store.merge_files("rows").count() == 0


def test_a_stopped_commit_blocks_no_later_one_and_a_newer_one_is_never_lost(spark, tmp_path):
    first, second = Store(spark, str(tmp_path)), Store(spark, str(tmp_path))
    (tmp_path / "_commits" / "version=000001" / "_temporary").mkdir(parents=True)
    first.replace("a", spark.range(3))
    first.commit()
    assert Store(spark, str(tmp_path)).read("a").count() == 3
    second.replace("a", spark.range(4))
    with pytest.raises(RuntimeError):
        second.commit()
