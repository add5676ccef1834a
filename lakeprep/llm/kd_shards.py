"""Deal a corpus into shards of equal bytes by a k-d tree over its metadata.

Everything runs on sums per cell, a cell being all documents with the same metadata
coordinates and the same bucket of a hash. A source or language that holds much of the
corpus therefore spreads over many cells, and no step sees single documents until the
finished tree is applied to them.
"""

from __future__ import annotations

from functools import reduce

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.types import NumericType

from lakeprep.llm.texts import staged

#: Cells into which documents with the same metadata are dealt.
SPREAD = 1 << 14
_STEPS = 1 << 12


def _coordinate(docs: DataFrame, name: str) -> Column:
    """A metadata value as an integer from 0 to _STEPS: numbers by their logarithm, others by a hash."""
    if isinstance(docs.schema[name].dataType, NumericType):
        position = F.log2(F.greatest(F.col(name).cast("double"), F.lit(0.0)) + 1) * (_STEPS / 64)
        position = F.when(F.isnan(position), 0).otherwise(F.least(position, F.lit(_STEPS)))
    else:
        position = F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(_STEPS)) + 1
    return F.coalesce(position.cast("int"), F.lit(0))


def _places(rows: DataFrame, axis: str) -> DataFrame:
    """For each of the at most _STEPS + 1 values of an axis, the middle of its stretch when all bytes
    lie in a row by the axis (twice that, to keep it whole)."""
    sums = rows.groupBy(axis).agg(F.sum("size").alias("bytes"))
    return sums.select(axis, (F.sum("bytes").over(Window.orderBy(axis)) * 2 - F.col("bytes")).alias(f"at_{axis}"))


def _cut(sums: DataFrame, by: str, need: str) -> DataFrame:
    """Per node, the value of ``by`` at which the running sum of bytes comes to ``need``.

    Returns the node, the value as ``cut_<by>`` and the bytes still missing before it.
    """
    sums = sums.groupBy("node", by).agg(F.sum("bytes").alias("bytes"), F.first(need).alias("need"))
    upto = F.sum("bytes").over(Window.partitionBy("node").orderBy(by))
    sums = sums.withColumn("before", upto - F.col("bytes"))
    return sums.filter("before <= need").groupBy("node").agg(
        F.max(F.struct(by, (F.col("need") - F.col("before")).alias("missing"), "bytes")).alias("at")
    ).select("node", F.col(f"at.{by}").alias(f"cut_{by}"), F.col("at.missing").alias("missing"),
             F.col("at.bytes").alias("cut_bytes"))


def kd_shards(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"),
              row_key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's shard and its place there.

    A node that stands for several shards is split at the weighted median (the share of
    bytes that its left shards are due) along its widest dimension: the one whose values
    there lie the most bytes of the corpus apart. A rare language thus never makes a node
    wide. Documents that tie at the cut are divided by their hash. Leaves are single shards. A document weighs
    the bytes of its text plus 8; a null text weighs 8, null metadata sorts first, and
    repeated rows count one by one. Returns ``row_key``, ``size``, ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard). An empty table
    gives no rows.
    """
    axes = [f"axis_{k}" for k in range(len(dimensions))]
    rows = docs.select(
        *row_key,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        *[_coordinate(docs, d).alias(a) for d, a in zip(dimensions, axes)],
    ).withColumn("spread", F.pmod(F.xxhash64(*row_key, "text_crc32", "size"), F.lit(SPREAD)).cast("int"))
    rows = staged(rows, "shard-rows")
    cell = [*axes, "spread"]
    cells = rows.groupBy(*cell).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    for a in axes:
        cells = cells.join(F.broadcast(_places(rows, a)), a)
    places = [f"at_{a}" for a in axes]
    cells = cells.select(*cell, *places, "bytes", "n", F.lit(0).alias("node"), F.lit(shards).alias("leaves")).checkpoint()

    depth = (shards - 1).bit_length()
    for _ in range(depth):
        widths = [F.struct((F.max(p) - F.min(p)).alias("width"), F.lit(-k).alias("axis")) for k, p in enumerate(places)]
        nodes = cells.filter("leaves > 1").groupBy("node").agg(
            (-F.greatest(*widths)["axis"] if len(axes) > 1 else F.lit(0)).alias("widest"),
            (F.sum("bytes") * F.floor(F.first("leaves") / 2) / F.first("leaves")).alias("due"))
        placed = cells.join(nodes, "node", "left").withColumn(
            "along", reduce(lambda other, k: F.when(F.col("widest") == k, F.col(axes[k])).otherwise(other),
                            range(1, len(axes)), F.col(axes[0])))
        splitting = placed.filter("leaves > 1")
        first = _cut(splitting, "along", "due").withColumnRenamed("missing", "rest").drop("cut_bytes")
        tied = splitting.join(first, "node").filter("along = cut_along")
        second = _cut(tied, "spread", "rest")
        left_leaves = F.floor(F.col("leaves") / 2).cast("int")
        # The cell at the cut goes to the side that it leaves nearer to its due.
        goes_left = (F.col("along") < F.col("cut_along")) | (F.col("along") == F.col("cut_along")) & (
            (F.col("spread") < F.col("cut_spread"))
            | (F.col("spread") == F.col("cut_spread")) & (F.col("missing") * 2 >= F.col("cut_bytes")))
        cells = placed.join(first, "node", "left").join(second, "node", "left").select(
            *cell, *places, "bytes", "n",
            F.when((F.col("leaves") == 1) | goes_left, F.col("node")).otherwise(F.col("node") + left_leaves).alias("node"),
            F.when(F.col("leaves") == 1, 1).when(goes_left, left_leaves)
            .otherwise(F.col("leaves") - left_leaves).alias("leaves")).checkpoint()

    # Places: documents before a hash bucket of the shard, before a cell of the bucket, within the cell.
    buckets = cells.groupBy("node", "spread").agg(F.sum("n").alias("n")).select(
        "node", "spread", (F.sum("n").over(Window.partitionBy("node").orderBy("spread")) - F.col("n")).alias("ahead"))
    within = F.sum("n").over(Window.partitionBy("node", "spread").orderBy(*axes)) - F.col("n")
    starts = cells.withColumn("within", within).join(buckets, ["node", "spread"]).select(
        *cell, F.col("node").alias("shard"), (F.col("ahead") + F.col("within")).alias("start"))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy(*row_key, "text_crc32", "size")) - 1
    return rows.join(starts, cell).select(*row_key, "size", "text_crc32", "shard",
                                          (F.col("start") + place).cast("long").alias("slot"))
