"""Account for every Silver mile and dollar in Gold."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.freight import silver as S
from lakeprep.freight.silver_tables import SPECS
from lakeprep.freight.warehouse import star_for
from lakeprep.operators.latest import order_struct
from lakeprep.sources.tables import default_warehouse, write_and_read

# Silver table: its shipment id and the measures that the fact takes from it.
MEASURES = {
    "shipment": ("shipment_id", ["distance_miles"]),
    "internal_shipment": ("internal_shipment_id", ["fuel_cost_usd"]),
    "brokered_shipment": ("brokered_shipment_id", ["rate_usd", "profit_margin_usd"]),
}
OUTCOMES = ("no_shipment", "superseded", "rejected", "loaded")

_log = logging.getLogger(__name__)


def outcomes(rows: DataFrame, table: str, decided: DataFrame) -> DataFrame:
    """Rows and totals of a Silver table's measures by outcome, before they are summed up.

    ``decided`` has ``shipment_id`` and ``outcome`` (rejected or loaded) of every Silver shipment.
    Rows are folded per id: the latest one shares the shipment's outcome, all others are superseded.
    """
    key, measures = MEASURES[table]
    latest = F.max(F.struct(order_struct(SPECS[table].target_columns).alias("o"), *measures)).alias("latest")
    folded = rows.groupBy(F.col(key).alias("shipment_id")).agg(
        F.count("*").alias("n"), latest, *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    known = folded.join(decided, "shipment_id", "left")
    parts = []
    for m in measures:
        own = F.coalesce(F.col("latest")[m], F.lit(0))
        lost = F.col("outcome").isNull()
        parts += [F.struct(F.lit(m).alias("measure"), o.alias("outcome"), n.cast("long").alias("rows"), t.cast("decimal(30,2)").alias("total"))
                  for o, n, t in ((F.when(lost, "no_shipment").otherwise(F.col("outcome")), F.when(lost, F.col("n")).otherwise(1),
                                   F.when(lost, F.col(m)).otherwise(own)),
                                  (F.lit("superseded"), F.when(lost, 0).otherwise(F.col("n") - 1), F.when(lost, 0).otherwise(F.col(m) - own)))]
    return known.select(F.inline(F.array(*parts)))


def gold_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and total of each measure that were loaded, rejected, superseded or had no shipment.

    The loaded totals are compared with the stored fact; the comparison is written next to the
    star, and a difference is logged as an error.
    """
    star = star_for(spark, raw_dir)
    decided = star.fact_shipments.select("shipment_id", F.lit("loaded").alias("outcome")) \
        .union(star.fact_rejects.select("shipment_id", F.lit("rejected")))
    none = spark.createDataFrame([(m, o, 0) for _, ms in MEASURES.values() for m in ms for o in OUTCOMES],
                                 "measure string, outcome string, rows long").withColumn("total", F.lit(0).cast("decimal(30,2)"))
    parts = [outcomes(S.cleaned(spark, raw_dir, table), table, decided) for table in MEASURES]
    root = f"{default_warehouse(spark, raw_dir)}/gold"
    report = reduce(DataFrame.unionByName, parts, none).groupBy("measure", "outcome") \
        .agg(F.sum("rows").alias("rows"), F.sum("total").cast("decimal(20,2)").alias("total"))
    report = write_and_read(report.coalesce(1), f"{root}/_reconciliation")

    measures = [m for _, ms in MEASURES.values() for m in ms]
    stored = star.fact_shipments.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(20,2)").alias(m) for m in measures]) \
        .unpivot([], measures, "measure", "stored_total")
    compared = report.filter("outcome = 'loaded'").join(stored, "measure") \
        .select("measure", F.col("total").alias("loaded_total"), "stored_total", (F.col("total") == F.col("stored_total")).alias("equal"))
    for r in write_and_read(compared.coalesce(1), f"{root}/_checks_loaded_totals").filter("NOT equal").collect():
        _log.error("%s: %s loaded, but the fact holds %s", r["measure"], r["loaded_total"], r["stored_total"])
    return report
