"""Boundary values of the column cleaning functions, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeprep.functions import cleaning as C

# Made up for the test: raw text as a feed might send it, odd rows on purpose.
NUMBERS = [
    ("12", 12, Decimal("12.00"), 1),
    (" 12 ", 12, Decimal("12.00"), 1),
    ("12.0", 12, Decimal("12.00"), 1),
    ("12.7", 12, Decimal("12.70"), 1),
    ("-12.7", -12, Decimal("-12.70"), -1),
    ("-3", -3, Decimal("-3.00"), -1),
    ("0.004", 0, Decimal("0.00"), 1),
    ("-0.01", 0, Decimal("-0.01"), -1),
    ("0", 0, Decimal("0.00"), 0),
    ("-0.000", 0, Decimal("0.00"), 0),
    ("1.005", 1, Decimal("1.01"), 1),
    ("-1.005", -1, Decimal("-1.01"), -1),
    (".5", 0, Decimal("0.50"), 1),
    ("+5", 5, Decimal("5.00"), 1),
    ("5.", 5, Decimal("5.00"), 1),
    ("02134", 2134, Decimal("2134.00"), 1),
    ("2147483648", None, None, 1),
    ("99999999.995", 99999999, None, 1),
    ("x", None, None, None),
    ("N/A", None, None, None),
    ("1,204", None, None, None),
    ("1e5", None, None, None),
    ("", None, None, None),
    ("   ", None, None, None),
    (None, None, None, None),
]


def test_numbers(spark):
    df = spark.createDataFrame([(r[0],) for r in NUMBERS], "s string")
    got = df.select(
        "s", C.cast_integer("s").alias("i"), C.cast_decimal("s").alias("d"), C.number_sign("s").alias("g")
    ).collect()
    by_text = {r["s"]: (r["i"], r["d"], r["g"]) for r in got}
    for text, i, d, g in NUMBERS:
        assert by_text[text] == (i, d, g), text


TIMES = [
    ("2025-01-01", dt.datetime(2025, 1, 1)),
    (" 2025-01-01 23:59:59 ", dt.datetime(2025, 1, 1, 23, 59, 59)),
    ("2025-02-31", None),
    ("31/02/2025", None),
    ("0000-00-00", None),
    ("2025-01-01 24:00:00", None),
    ("3/7/2025", None),
    ("2025/03/07", None),
    ("yesterday", None),
    ("2025-01-01T10:00:00", None),
    (None, None),
]


def test_timestamps_and_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "s string")
    got = {r["s"]: (r["ts"], r["d"]) for r in df.select(
        "s", C.parse_timestamp("s").alias("ts"), C.parse_date("s").alias("d")).collect()}
    for text, want in TIMES:
        assert got[text][0] == want, text
        assert got[text][1] == (want.date() if want else None), text


@pytest.mark.parametrize(
    "text,want",
    [("1", True), ("0", False), ("1.0", True), ("0.0", False), ("true", True), ("TRUE ", True), ("Yes", True),
     ("y", True), ("t", True), ("no", False), ("FALSE", False), ("n", False), ("f", False), ("2", True),
     ("-1", True), ("maybe", None), ("", None), (None, None)],
)
def test_boolean(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(C.cast_boolean("s")).first()[0] == want


def test_text_rules(spark):
    df = spark.createDataFrame([("  PORT-LYLE ", " ab@Example.COM ", " v001 ")], "c string, e string, i string")
    r = df.select(C.clean_title("c"), C.clean_email("e"), C.clean_identifier("i"), C.clean_text("c")).first()
    assert tuple(r) == ("Port-lyle", "ab@example.com", "V001", "PORT-LYLE")


def test_standardize_ignores_case_only(spark):
    spellings = {"Active": "Active", "Undermaintainence": "UnderMaintenance", "UnderMaintenance": "UnderMaintenance"}
    rows = [("active",), ("ACTIVE",), (" Active",), ("undermaintainence",), ("Retired",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(C.standardize("s", spellings)).collect()]
    assert got == ["Active", "Active", " Active", "UnderMaintenance", "Retired", None]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 7, 10, 0),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(C.date_key("t")).collect()] == [20250307, None]


def test_cleaning_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "s string")
    plan = df.select(C.cast_integer("s"), C.parse_timestamp("s"), C.cast_boolean("s"),
                     C.standardize("s", ["A"])).select(F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
