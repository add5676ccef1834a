"""Publishing the star to readers who rely on its declared constraints.

A row that breaks a constraint is quarantined with the column and the reason instead of being
published, and so are the rows that refer to it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.freight.warehouse import GOLD_FOREIGN_KEYS, GOLD_NOT_NULL, GOLD_TEXT_LIMITS, star_for
from lakeprep.sources.store import Store
from lakeprep.sources.tables import default_warehouse, run_each

QUARANTINE = "_quarantined"


def _parents(table: str) -> dict[str, tuple[str, str]]:
    """Foreign key column -> the table and column that it refers to."""
    return {column: (parent, key) for _, child, column, parent, key in GOLD_FOREIGN_KEYS if child == table}


def judge_rows(table: str, rows: DataFrame, published: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``broken``: the first column that breaks a constraint and the reason, or NULL.

    Reasons are ``null``, ``too_long`` and ``missing_parent``: a foreign key without a row among
    the ``published`` ones.
    """
    columns, parents = rows.columns, _parents(table)
    for column, (parent, key) in parents.items():
        known = published[parent].select(F.col(key).alias(column), F.lit(True).alias(f"_known_{column}")).distinct()
        rows = rows.join(known, column, "left")
    found = []
    for c in columns:
        checks = []
        if c in GOLD_NOT_NULL[table]:
            checks.append((F.col(c).isNull(), "null"))
        if c in GOLD_TEXT_LIMITS[table]:
            checks.append((F.length(c) > GOLD_TEXT_LIMITS[table][c], "too_long"))
        if c in parents:
            checks.append((F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(), "missing_parent"))
        found += [F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(reason).alias("reason"))) for broken, reason in checks]
    return rows.select(*columns, F.coalesce(*found).alias("broken"))


def publish_star(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Publish the Gold ``tables`` under ``root`` and return the quarantined rows' keys, columns and reasons.

    Tables follow those that they refer to. All of them appear with one commit, next to a table of
    the rows held back from each, so readers see the old star or the new one, and a stopped run
    can be repeated.
    """
    store = Store(next(iter(tables.values())).sparkSession, root)
    published: dict[str, DataFrame] = {}

    def publish(name: str) -> None:
        rows = judge_rows(name, tables[name], published)
        store.replace(name + QUARANTINE, rows.filter("broken IS NOT NULL").select("*", "broken.*").drop("broken"))
        published[name] = store.replace(name, rows.filter("broken IS NULL").drop("broken"))

    while waiting := [name for name in tables if name not in published]:
        run_each(publish, [name for name in waiting if all(parent in published for parent, _ in _parents(name).values())])
    store.commit()
    return reduce(DataFrame.union, [
        store.read(name + QUARANTINE).select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("long").alias("row_key"), "column_name", "reason")
        for name, df in tables.items()])


def gold_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the star of the raw feeds; the rows held back because they break a declared constraint."""
    return publish_star(star_for(spark, raw_dir).tables(), f"{default_warehouse(spark, raw_dir)}/published")
