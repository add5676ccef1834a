"""Table operators against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from lakeprep.operators.conform import ColumnSpec, QualityRule, TableSpec, conform, duplicate_groups, \
    rejected_rows, row_rule_counts
from lakeprep.operators.keys import keep_existing_keys, surrogate_key
from lakeprep.operators import latest
from lakeprep.operators.latest import latest_per_key, lowest_per_key
from lakeprep.operators.scd import scd1_merge, scd2_rewrite, scd2_versions, unknown_member


def test_surrogate_key_equals_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "grp int, id string")
    want = {r["id"]: r["rn"] for r in df.select(
        "id", F.row_number().over(Window.orderBy("grp", "id")).alias("rn")).collect()}
    for parts in (1, 3, 11):
        got = surrogate_key(df.repartition(parts), ["grp", "id"], "k", partitions=parts + 2)
        assert {r["id"]: r["k"] for r in got.collect()} == want


def test_surrogate_key_with_offset_and_empty_input(spark):
    df = spark.createDataFrame([("b",), ("a",)], "id string")
    assert sorted((r["id"], r["k"]) for r in surrogate_key(df, ["id"], "k", start=10).collect()) == [("a", 11), ("b", 12)]
    assert surrogate_key(df.filter("false"), ["id"], "k").count() == 0


def test_keep_existing_keys(spark):
    existing = spark.createDataFrame([("a", 1), ("c", 2)], "id string, k long")
    fresh = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "id string")
    got = {r["id"]: r["k"] for r in keep_existing_keys(fresh, existing, ["id"], "k", ["id"]).collect()}
    assert got == {"a": 1, "c": 2, "b": 3, "d": 4}


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = rnd.choice([1, 2, 3, None]) if i % 7 else 1  # key 1 is hot on purpose
        rows.append((key, dt.date(2025, 1, rnd.randint(1, 5)), dt.datetime(2025, 1, 1, rnd.randint(0, 2)),
                     rnd.choice(["x", "y", None]), rnd.choice([1, 2, None])))
    df = spark.createDataFrame(rows, "k int, load_date date, ingestion_timestamp timestamp_ntz, a string, b int")
    got = {r["k"]: (r["a"], r["b"], r["first_load_date"]) for r in
           latest_per_key(df, ["k"], ["a", "b"], first=["load_date"]).collect()}

    def sort_key(r):
        text = lambda v: (0, "") if v is None else (1, str(v))  # NULL lowest
        return (r[1], r[2], text(r[3]), text(r[4]))

    want = {}
    for k in {r[0] for r in rows if r[0] is not None}:
        mine = [r for r in rows if r[0] == k]
        best = max(mine, key=sort_key)
        want[k] = (best[3], best[4], min(r[1] for r in mine))
    assert got == want


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_sorts_rows_only_after_they_are_gathered(spark):
    df = spark.range(9).selectExpr("id % 3 AS k", "string(id) AS a", "date '2025-01-01' AS load_date", "id AS ingestion_timestamp")
    plan = plan_of(latest_per_key(df, ["k"], ["a"]))
    assert "SortAggregate" in plan and "Sort" not in plan.split("REPARTITION_BY_COL")[1]


def test_frequent_keys_are_thinned_out_without_changing_the_pick(spark, monkeypatch):
    rows = [(k, f"{k}{i % 7}", None if i == 5 else dt.date(2025, 1, 1 + i % 9), i % 4) for k in ("x", "y", None) for i in range(3 if k == "y" else 40)]
    df = spark.createDataFrame(rows, "k string, a string, load_date date, ingestion_timestamp int")
    picks = [lambda: latest_per_key(df, ["k"], ["a"], first=["load_date"]), lambda: latest_per_key(df, ["k"], ["a"], keep_nulls=True),
             lambda: latest_per_key(df, ["k", "load_date"], ["a"], keep_nulls=True), lambda: latest.deciding_rows(df, ["k"], ["k", "a"])]
    want = [sorted(map(str, pick().collect())) for pick in picks]
    monkeypatch.setattr(latest, "FREQUENT", 3)
    assert [sorted(map(str, pick().collect())) for pick in picks] == want
    assert latest.gather(df, ["k"], latest.DEFAULT_ORDER).filter("k = 'x'").count() == 4


def test_lowest_per_key_puts_null_first(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, None, "z"), (1, 5, None), (2, 3, "a")], "k int, a int, b string")
    got = {r["k"]: (r["a"], r["b"]) for r in lowest_per_key(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: (None, "z"), 2: (3, "a")}


def test_scd1_merge_keeps_keys_and_overwrites(spark):
    first = spark.createDataFrame(
        [(1, "a", dt.date(2025, 1, 1)), (2, "b", dt.date(2025, 1, 2))], "id int, name string, effective_date date")
    dim1 = scd1_merge(None, first, "id", "k", ["name"])
    second = spark.createDataFrame(
        [(2, None, dt.date(2025, 1, 2)), (3, "c", dt.date(2025, 1, 3)), (0, "z", dt.date(2025, 1, 3))],
        "id int, name string, effective_date date")
    dim2 = {r["id"]: (r["k"], r["name"], r["effective_date"]) for r in scd1_merge(dim1, second, "id", "k", ["name"]).collect()}
    assert dim2[1] == (1, "a", dt.date(2025, 1, 1))
    assert dim2[2] == (2, None, dt.date(2025, 1, 2))
    assert {dim2[0][0], dim2[3][0]} == {3, 4} and dim2[0][0] < dim2[3][0]


def test_scd2_versions(spark):
    rows = [("v1", dt.date(2025, 1, d), s) for d, s in [(1, "A"), (2, "A"), (3, "B"), (5, None), (6, None), (7, "B")]]
    rows += [("v2", dt.date(2025, 1, 4), "A")]
    df = spark.createDataFrame(rows, "id string, d date, status string")
    got = sorted((tuple(r) for r in scd2_versions(df, "id", "d", ["status"]).collect()), key=lambda r: (r[0], r[2]))
    assert got == [
        ("v1", "A", dt.date(2025, 1, 1), dt.date(2025, 1, 3), False),
        ("v1", "B", dt.date(2025, 1, 3), dt.date(2025, 1, 5), False),
        ("v1", None, dt.date(2025, 1, 5), dt.date(2025, 1, 7), False),
        ("v1", "B", dt.date(2025, 1, 7), None, True),
        ("v2", "A", dt.date(2025, 1, 4), None, True),
    ]


def test_unknown_member_added_once(spark):
    dim = spark.createDataFrame([(1, 10, "x")], "k long, id int, name string")
    once = unknown_member(dim, "k", "id")
    twice = unknown_member(once, "k", "id")
    assert sorted(tuple(r) for r in twice.collect()) == [(-1, -1, "N/A"), (1, 10, "x")]


SPEC = TableSpec(
    "t", ("id", "amount", "day"),
    (ColumnSpec("id", "id", "int"), ColumnSpec("amount", "amount", "dec"), ColumnSpec("day", "day", "date")),
    (QualityRule("id", "null", "drop", 1), QualityRule("amount", "non_positive", "drop", 2),
     QualityRule("day", "before", "flag", 2, bound="2000-01-01", name="before_2000")),
)
# Made up for the test: raw rows with every boundary of the rules above.
RAW = [("1", "0.004", "1999-12-31"), ("2", "0", "2000-01-01"), (None, "-1", "1990-01-01"), ("x", "-0.01", None),
       ("5", None, "junk"), ("6", "12", "2025-01-01"), ("6", "12", "2025-01-01")]


def test_rules_kept_plus_rejected_equals_raw(spark):
    raw = spark.createDataFrame(RAW, "id string, amount string, day string")
    clean = conform(raw, SPEC)
    rejected = rejected_rows(raw.withColumn("source_filename", F.lit("f")).withColumn("load_date", F.current_date()),
                             SPEC)
    assert clean.count() + rejected.count() == raw.count()
    assert sorted((r["column_name"], r["check_name"]) for r in rejected.collect()) == [
        ("amount", "non_positive"), ("amount", "non_positive"), ("id", "null")]
    counts = row_rule_counts(raw, SPEC).first()
    # NULL id: 1 row; non-positive amounts among rows with an id: '0' and '-0.01'; before 2000 among them: 1999-12-31
    assert (counts["rows"], counts["kept"], counts["r0"], counts["r1"], counts["r2"]) == (7, 4, 1, 2, 1)


def test_duplicate_groups_include_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",), (" a",)], "k string")
    assert sorted((r["k"] or "", r["occurrences"]) for r in duplicate_groups(df, ["k"]).collect()) == [("", 2), ("a", 2)]


def test_interval_join_matches_brute_force(spark):
    from lakeprep.operators.interval import interval_join

    d = dt.date
    versions = [("v1", 1, d(2025, 1, 1), d(2025, 3, 15)), ("v1", 2, d(2025, 3, 15), None),
                ("v2", 3, d(2025, 2, 1), d(2025, 2, 2))]
    events = [(i, vid, dt.datetime(2025, m, day, 8)) for i, (vid, m, day) in enumerate(
        [("v1", 1, 1), ("v1", 3, 14), ("v1", 3, 15), ("v1", 12, 31), ("v2", 2, 1), ("v2", 2, 2), ("v3", 1, 1)])]
    events.append((99, "v1", None))
    iv = spark.createDataFrame(versions, "vid string, ver int, start date, stop date")
    ev = spark.createDataFrame(events, "eid int, vid string, at timestamp_ntz")
    got = {r["eid"]: r["ver"] for r in interval_join(ev, iv, "vid", "at", "start", "stop").collect()}

    def brute(vid, at):
        for v, ver, s, e in versions:
            if at is not None and v == vid and s <= at.date() and (e is None or at.date() < e):
                return ver
        return None

    assert got == {eid: brute(vid, at) for eid, vid, at in events}


def test_surrogate_key_dense_with_payload_columns(spark):
    # Extra columns make a counts-only branch prune differently from the keyed rows.
    df = spark.range(20000).select(
        (F.col("id") * 7919 % 20011).alias("k"), F.concat(F.lit("p"), F.col("id").cast("string")).alias("payload"),
        (F.col("id") % 13).alias("g"),
    ).repartition(7)
    keys = sorted(r[0] for r in surrogate_key(df, ["k"], "sk", partitions=11).select("sk").collect())
    assert keys == list(range(1, 20001))


def test_reconciliation_log_marks_failed_tables(spark):
    from lakeprep.operators.reconcile import reconciliation_log, reconcile_summary

    log = reconciliation_log(spark, [("a", 3, 3), ("b", 3, 2), ("c", 0, 0, True)], dt.datetime(2026, 1, 1))
    assert {r["table_name"]: r["status"] for r in log.collect()} == {"a": "PASS", "b": "FAIL", "c": "FAIL"}
    assert tuple(reconcile_summary(log).first()) == (3, 1, 2)


def test_scd1_merge_takes_the_earlier_first_date(spark):
    ddl = "id int, name string, first date"
    old = scd1_merge(None, spark.createDataFrame([(1, "a", dt.date(2025, 3, 1))], ddl), "id", "k", ["name"], "first")
    new = scd1_merge(old, spark.createDataFrame([(1, "b", dt.date(2025, 2, 1))], ddl), "id", "k", ["name"], "first").first()
    assert (new["name"], new["effective_date"]) == ("b", dt.date(2025, 2, 1))


def test_scd2_rewrite_keeps_keys_of_versions_that_stay(spark):
    day = lambda d: dt.date(2025, 1, d)
    ddl = "id int, day date, v string"

    def versions(rows):
        return scd2_versions(spark.createDataFrame(rows, ddl), "id", "day", ["v"])

    states = [(1, day(1), "a"), (1, day(9), "c"), (2, day(2), "x")]
    dim = scd2_rewrite(None, versions(states), None, "id", "k", 0)
    before = {(r["id"], r["effective_date"]): r["k"] for r in dim.collect()}
    later = [*states[:2], (1, day(5), "b"), (3, day(1), "y")]  # a late day in the middle, and a new member
    touched = spark.createDataFrame([(1,), (3,)], "id int")
    after = scd2_rewrite(dim, versions(later), touched, "id", "k", 10).collect()
    keys = {(r["id"], r["effective_date"]): r["k"] for r in after}
    assert before.items() <= keys.items() and sorted(set(keys.values()) - set(before.values())) == [11, 12]
    assert {(r["id"], r["v"], r["expiry_date"]) for r in after} == {
        (1, "a", day(5)), (1, "b", day(9)), (1, "c", None), (2, "x", None), (3, "y", None)}


def test_members_missing_from_a_later_load_stay(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, n string")
    got = keep_existing_keys(spark.createDataFrame([("b",), ("c",)], "n string"), old, ["n"], "k", ["n"])
    assert sorted((r["n"], r["k"]) for r in got.collect()) == [("a", 1), ("b", 2), ("c", 3)]
