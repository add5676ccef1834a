"""Keep a current-state table up to date from a change stream.

The stream is reduced per key with a streaming aggregation that keeps, in Spark's
checkpointed state store, the winning row of each key: the greatest by
``(load_date, ingestion_timestamp, values as text)``, NULL lowest. A late row with
an older load date never wins, and a repeated row changes nothing.

Each micro-batch emits only the keys it changed (update mode). ``foreachBatch``
merges them into the target table: the next version is the previous version
without those keys plus their new rows. The version number is the batch id, so a
batch replayed after a failure rewrites the same version instead of appending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep.operators.latest import order_struct
from lakeprep.sources.tables import list_versions


def latest_state(stream: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Streaming aggregation: one winning row per key, kept in the state store."""
    winner = F.max(F.struct(order_struct(values).alias("o"), F.struct(*[F.col(v) for v in values]).alias("p")))
    agg = stream.filter(F.col(key).isNotNull()).groupBy(key).agg(winner.alias("_w"))
    return agg.select(key, *[F.col("_w.p").getField(v).alias(v) for v in values if v != key])


def _merge_batch(target_root: str, key: str, columns: Sequence[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{target_root.rstrip('/')}/version={batch_id + 1:06d}"
        if batch_id + 1 in list_versions(spark, target_root):
            return
        older = [v for v in list_versions(spark, target_root) if v <= batch_id]
        changed = batch.select(*columns)
        if older:
            prev = spark.read.parquet(f"{target_root.rstrip('/')}/version={older[-1]:06d}")
            changed = prev.join(changed.select(key), key, "left_anti").unionByName(changed)
        changed.write.mode("overwrite").parquet(path)

    return merge


def start_upsert(stream: DataFrame, key: str, values: Sequence[str], target_root: str,
                 checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start upserting the latest row per ``key`` of ``stream`` into ``target_root``."""
    state = latest_state(stream, key, values)
    columns = [key, *[v for v in values if v != key]]
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_merge_batch(target_root, key, columns))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_target(spark, target_root: str) -> DataFrame | None:
    versions = list_versions(spark, target_root)
    if not versions:
        return None
    return spark.read.parquet(f"{target_root.rstrip('/')}/version={versions[-1]:06d}")
