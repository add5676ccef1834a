"""Late files and dispatch changes, on hand-written rows (made up)."""

from __future__ import annotations

import datetime as dt

from lakeprep.freight import timeliness as T

AUDIT = "ingestion_timestamp timestamp_ntz, source_filename string, load_date date"


def _at(day: int, hour: int = 0) -> tuple:
    return dt.datetime(2025, 1, day, hour), f"f_202501{day:02d}.csv", dt.date(2025, 1, day)


def test_dispatch_swaps(spark, tmp_path):
    v = ["V00000000" + str(i) for i in range(4)]
    rows = [("1", "10", v[1], None, *_at(1)), ("1", "10", v[1], "T", *_at(2)), ("1.0", "11", v[1], None, *_at(3)),
            ("1", "12", v[2], None, *_at(4)), ("1", "10", v[1], None, *_at(5)), ("2", "10", v[1], None, *_at(1)),
            (None, "10", v[1], None, *_at(1)), (None, "11", v[1], None, *_at(2))]
    spark.createDataFrame(rows, "shipment_id string, driver_id string, truck_id string, trailer_id string, " + AUDIT) \
        .write.parquet(str(tmp_path / "dispatch.parquet"))
    got = T.dispatch_swaps(spark, str(tmp_path)).orderBy("swap_number").collect()
    assert [(r["shipment_id"], r["swap_number"], r["swapped_on"].day, r["from_driver_id"], r["to_driver_id"], r["changed"])
            for r in got] == [(1, 1, 3, 10, 11, "driver"), (1, 2, 4, 11, 12, "both")]


def test_load_latency(spark):
    row = ("1", "a", "b", "Delivered", "2024-12-30", "Frozen", "5", "10", "7")
    ddl = ", ".join(f"{c} string" for c in T.SPECS["shipment"].source_columns)
    late = (dt.datetime(2025, 1, 4), "f_20250101.csv", dt.date(2025, 1, 1))
    rows = [(*row, *_at(1)), (*row, *late), ("2", *row[1:4], None, *row[5:], *late)]
    r = T.load_latency(spark.createDataFrame(rows, f"{ddl}, {AUDIT}"), "shipment").collect()
    assert [tuple(x) for x in r] == [("shipment", dt.date(2025, 1, 1), 2, 3, 1, 2.0, 2)]
