"""Dense surrogate keys in a total order, without funnelling rows through one task.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to a single
task. Instead the rows are range-partitioned and sorted on the order columns, each
row gets its position inside its partition, and a tiny table of per-partition row
counts (one row per partition, so its size is bounded by the partition count, not
the data) supplies the offset of each partition. The result equals
``start + row_number() OVER (ORDER BY order_cols)`` as long as the order is total.

The positioned rows are checkpointed to the session's checkpoint folder first, so
the positions and the counts are computed from one fixed partitioning. Without
it the two would be planned as separate range exchanges whose sampled
boundaries can differ, and retried tasks could see yet another partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.sources.tables import shared_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dealt_by(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``df`` with those of a key in one of ``spark.sql.shuffle.partitions`` partitions.

    With the number given, Spark does not merge them into a few large ones, in which sorting or
    joining whole rows would need more memory than a task has.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def surrogate_key(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    name: str,
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, 3, ... following ``order_cols`` (ascending, NULL first)."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    positioned = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    positioned = positioned.select(
        "*",
        F.shiftright(F.col("_mid"), _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    ).drop("_mid")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        positioned.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def keep_existing_keys(
    fresh: DataFrame,
    existing: DataFrame | None,
    natural: Sequence[str],
    name: str,
    order_cols: Sequence[str],
    carry: bool = True,
) -> DataFrame:
    """Re-key ``fresh`` so that members already in ``existing`` keep their key, and add
    (if ``carry``) the members that only ``existing`` has.

    Rows of ``fresh`` whose ``natural`` key is in ``existing`` take its ``name``
    value; the others are numbered above the existing maximum in ``order_cols``
    order. Without ``existing`` the keys are simply dense in that order.
    """
    if existing is None and name in fresh.columns:
        return fresh
    base = fresh.drop(name) if name in fresh.columns else fresh
    if existing is None:
        return surrogate_key(base, order_cols, name)
    known = existing.select(*natural, name)
    joined = base.join(known, list(natural), "left")
    old = joined.filter(F.col(name).isNotNull())
    top = existing.agg(F.coalesce(F.max(name), F.lit(0))).first()[0]
    new = joined.filter(F.col(name).isNull()).drop(name)
    if not carry:
        return old.unionByName(surrogate_key(new, order_cols, name, start=int(top)))
    absent = existing.join(base.select(*natural), list(natural), "left_anti")
    numbered = surrogate_key(new, order_cols, name, start=int(top))
    return old.unionByName(numbered).unionByName(absent, allowMissingColumns=True)
