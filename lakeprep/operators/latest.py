"""Pick one row per key from a change feed.

A feed may resend a key many times; the row that wins is the greatest by
``(load_date, ingestion_timestamp, values as text in column order)`` with NULL
lowest, which is a total order, so the pick never depends on partitioning.

The pick is an aggregate (``max`` over a struct) of rows that are gathered by key first, so
whole rows are sorted in small shuffled partitions only, never in large file splits. Of a key
that holds a large share of the feed only the rows that can still win are gathered, so it
never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ORDER = ("load_date", "ingestion_timestamp")
#: Keys with more rows than this are thinned out before their rows are gathered.
FREQUENT = 100_000


def order_struct(values: Sequence[str], order: Sequence[str] = DEFAULT_ORDER) -> Column:
    """Struct whose natural ordering is the change-feed order (NULL lowest)."""
    return F.struct(
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(v).cast("string").alias(f"_v{i}") for i, v in enumerate(values)],
    )


def gather(df: DataFrame, key: Sequence[str], order: Sequence[str], first: Sequence[str] = (), both_ends: bool = False) -> DataFrame:
    """The rows of ``df`` with those of a key in one partition, save for rows of frequent keys that cannot win.

    A frequent key keeps its rows with the greatest value of the leading ``order`` column, and
    with ``both_ends`` those with the smallest (or NULL) too. Columns named in ``first`` then hold,
    as ``first_<name>``, the minimum over all rows of a frequent key, and the row's own value otherwise.
    """
    by = next((o for o in order if o not in key), order[0])
    known = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(by).alias("_newest"), F.min(by).alias("_oldest"),
        *[F.min(c).alias(f"_first_{c}") for c in first]).filter(F.col("_rows") > FREQUENT)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)])
    wins = F.col("_rows").isNull() | F.col(by).eqNullSafe(F.col("_newest"))
    if both_ends:
        wins = wins | F.col(by).isNull() | (F.col(by) == F.col("_oldest"))
    # At most one key in FREQUENT rows is frequent, so the broadcast stays small.
    rows = df.join(F.broadcast(known), same, "left").filter(wins)
    return rows.select(*df.columns, *[F.coalesce(f"_first_{c}", c).alias(f"first_{c}") for c in first]).repartition(*key)


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = DEFAULT_ORDER,
    first: Sequence[str] = (),
    keep_nulls: bool = False,
) -> DataFrame:
    """One row per key with the winning row's ``values``.

    ``first`` names columns whose minimum over the key is also returned as
    ``first_<name>`` (for example the first ``load_date`` a member was seen).
    Rows whose key has a NULL part are skipped unless ``keep_nulls``.
    """
    src = df
    if not keep_nulls:
        for k in key:
            src = src.filter(F.col(k).isNotNull())
    winner = F.max(F.struct(order_struct(values, order).alias("o"), F.struct(*[F.col(v) for v in values]).alias("p")))
    aggs = [winner.alias("_w")] + [F.min(f"first_{c}").alias(f"first_{c}") for c in first]
    rows = gather(src.select(*dict.fromkeys([*key, *values, *order, *first])), key, order, first)
    out = rows.groupBy(*key).agg(*aggs)
    rest = [v for v in values if v not in key]
    return out.select(*key, *[F.col("_w.p").getField(v).alias(v) for v in rest], *[f"first_{c}" for c in first])


def lowest_per_key(df: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key with the smallest ``values`` tuple (NULL first)."""
    src = df
    for k in key:
        src = src.filter(F.col(k).isNotNull())
    out = src.groupBy(*key).agg(F.min(F.struct(*[F.col(v) for v in values])).alias("_w"))
    return out.select(*key, *[F.col("_w").getField(v).alias(v) for v in values if v not in key])


def deciding_rows(df: DataFrame, key: Sequence[str], values: Sequence[str], order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The rows of each key that decide :func:`latest_per_key`: the winner, and one of the earliest.

    They can stand in for the whole feed: joined with later rows and reduced again, they give
    what all rows give, in whatever order the rows arrive. Columns are ``values`` and ``order``.
    """
    src = df
    for k in key:
        src = src.filter(F.col(k).isNotNull())
    columns = [*values, *order]
    row = F.struct(*columns)
    both = gather(src.select(*dict.fromkeys([*key, *columns])), key, order, both_ends=True).groupBy(*key).agg(
        F.max(F.struct(order_struct(values, order).alias("o"), row.alias("p"))).alias("last"),
        F.min(F.struct(order_struct(values, order).alias("o"), row.alias("p"))).alias("first"))
    return both.select(F.explode(F.array_distinct(F.array("last.p", "first.p"))).alias("row")).select("row.*")
