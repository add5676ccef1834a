"""Slowly changing dimensions as DataFrame transformations.

Parquet tables cannot be updated in place, so each load computes the next state of
a dimension as a DataFrame, to be written as a new table version.

Type 1 (:func:`scd1_merge`) overwrites attributes and keeps one row per member.
Type 2 (:func:`scd2_versions`) keeps one row per version with validity
``[effective_date, expiry_date)``; ``expiry_date`` is NULL and ``is_current`` true
on the newest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.operators.keys import surrogate_key

SCD_COLUMNS = ("effective_date", "expiry_date", "is_current")


def scd1_merge(
    existing: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    surrogate: str,
    attrs: Sequence[str],
    effective: str = "effective_date",
) -> DataFrame:
    """Next state of a Type 1 dimension.

    ``snapshot`` has one row per member: ``key``, ``attrs`` and ``effective`` (the
    first date the member was seen). Members in both keep their surrogate key and
    the earlier effective date and take every attribute from the snapshot, so a NULL in
    the snapshot overwrites. Members only in ``existing`` stay as they are. New
    members get keys above the current maximum, in ``(effective, key)`` order.
    """
    cols = [surrogate, key, *attrs, *SCD_COLUMNS]
    snap = snapshot.select(key, *attrs, F.col(effective).alias("effective_date"))
    if existing is None:
        fresh = snap.select(
            key, *attrs, "effective_date",
            F.lit(None).cast("date").alias("expiry_date"), F.lit(True).alias("is_current"),
        )
        return surrogate_key(fresh, ["effective_date", key], surrogate).select(*cols)

    old = existing.select(*cols)
    max_key = int(old.agg(F.coalesce(F.max(surrogate), F.lit(0))).first()[0])
    joined = old.alias("o").join(snap.alias("s"), key, "full_outer")
    in_snap = F.col(f"s.effective_date").isNotNull()
    merged = joined.select(
        F.col(f"o.{surrogate}").alias(surrogate),
        F.col(key),
        *[F.when(in_snap, F.col(f"s.{a}")).otherwise(F.col(f"o.{a}")).alias(a) for a in attrs],
        F.least(F.col("o.effective_date"), F.col("s.effective_date")).alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )
    kept = merged.filter(F.col(surrogate).isNotNull())
    new = merged.filter(F.col(surrogate).isNull()).drop(surrogate)
    numbered = surrogate_key(new, ["effective_date", key], surrogate, start=max_key)
    return kept.unionByName(numbered.select(*cols))


def scd2_versions(states: DataFrame, key: str, day: str, attrs: Sequence[str]) -> DataFrame:
    """Type 2 versions from one full state per ``(key, day)``.

    A version starts on each day whose state differs from the previous day's state
    of the same member (NULL equals NULL). The window runs per member over its
    change days only, which are bounded by the calendar, not by the data volume.
    """
    by_day = Window.partitionBy(key).orderBy(day)
    state = F.struct(*[F.col(a) for a in attrs])
    starts = (
        states.select(key, day, *attrs, state.alias("_state"))
        .withColumn("_prev", F.lag("_state").over(by_day))
        .filter(F.col("_prev").isNull() | ~F.col("_state").eqNullSafe(F.col("_prev")))
    )
    nxt = F.lead(day).over(by_day)
    return starts.select(
        key,
        *attrs,
        F.col(day).alias("effective_date"),
        nxt.alias("expiry_date"),
        nxt.isNull().alias("is_current"),
    )


def scd2_rewrite(existing: DataFrame | None, versions: DataFrame, members: DataFrame, key: str, surrogate: str,
                 top: int) -> DataFrame:
    """Type 2 dimension after the histories of some members have changed.

    ``versions`` are all versions of the ``members`` and replace theirs; other members stay as
    they are. A version that was there before, told by its member and ``effective_date``,
    keeps its surrogate key. New ones are numbered above ``top``, the highest key ever given.
    """
    if existing is None:
        return surrogate_key(versions, ["effective_date", key], surrogate, start=top)
    joined = versions.join(existing.select(key, "effective_date", surrogate), [key, "effective_date"], "left")
    new = surrogate_key(joined.filter(F.col(surrogate).isNull()).drop(surrogate), ["effective_date", key], surrogate, start=top)
    return existing.join(members, key, "left_anti").unionByName(joined.filter(F.col(surrogate).isNotNull())).unionByName(new)


def unknown_member(dim: DataFrame, surrogate: str, key: str | None = None, label: str = "N/A") -> DataFrame:
    """Add the ``-1`` member, unless present: ``label`` in text attributes, valid since
    1900-01-01, NULL elsewhere."""
    values = []
    for f in dim.schema.fields:
        if f.name == surrogate:
            values.append(F.lit(-1).cast(f.dataType).alias(f.name))
        elif f.name == "is_current":
            values.append(F.lit(True).alias(f.name))
        elif f.name == "effective_date":
            values.append(F.lit("1900-01-01").cast(f.dataType).alias(f.name))
        elif f.dataType.simpleString() == "string":
            values.append(F.lit(label).alias(f.name))
        elif key is not None and f.name == key:
            values.append(F.lit(-1).cast(f.dataType).alias(f.name))
        else:
            values.append(F.lit(None).cast(f.dataType).alias(f.name))
    one = dim.sparkSession.range(1).select(*values)
    missing = one.join(dim.select(surrogate), surrogate, "left_anti")
    return dim.unionByName(missing)
