"""Hard negatives: rows of other labels that score nearly as high with an anchor as its positives.

Candidates lie in blocks along a Hilbert curve, so that a block holds similar vectors of one
label. A zone map keeps the least and the greatest value of every dimension in a block. From
it follow bounds on the block's scores with an anchor, and only blocks whose bounds meet the
wanted range of scores are read. The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window

from lakeprep.llm.texts import staged
from lakeprep.llm.vectors import as_column, as_matrix, equal_vectors, first_of_each, highest, longest, meet, \
    one_row_per_id, pack_vectors, table_of, usable_vectors

#: Dimensions with the widest spread that the curve runs through, and its bits for each.
CURVE_DIMENSIONS, CURVE_BITS = 16, 4
#: Zone maps that one task compares with anchors at a time.
PAGE_ZONES = 4096
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each grid cell (a line of coordinates below ``2 ** bits``) on the Hilbert curve."""
    x = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for axis in x:  # turn the part of the curve inside each half so that its ends meet
            upper = axis >> np.uint64(bit) & one == one
            swap = np.where(upper, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint64(bit) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    keys = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << one | (axis ^ turn) >> np.uint64(bit) & one
    return keys


def _spread(classes: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every dimension."""
    def sums(batches):
        n, total, square = 0, np.zeros(width), np.zeros(width)
        for batch in batches:
            m = as_matrix(batch.column("vector"), width)
            n, total, square = n + len(m), total + m.sum(axis=0), square + (m * m).sum(axis=0)
        yield table_of(["at", "n", "total", "square"], [np.arange(width), np.full(width, n), total, square])

    each = classes.select("vector").mapInArrow(sums, "at long, n long, total double, square double") \
        .groupBy("at").agg(*(F.sum(c).alias(c) for c in ("n", "total", "square"))).toPandas().sort_values("at")
    mean = (each["total"] / each["n"]).to_numpy()
    return mean, np.sqrt(np.maximum((each["square"] / each["n"]).to_numpy() - mean ** 2, 0))


def _in_blocks(classes: DataFrame, width: int, block_rows: int) -> DataFrame:
    """``classes`` with ``cell``, the block of each: neighbours on the curve that share a label."""
    mean, deviation = _spread(classes, width)
    axes = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    low, step = mean[axes] - 2 * deviation[axes], np.maximum(4 * deviation[axes], 1e-30) / (1 << CURVE_BITS)

    def add_key(batches):
        for batch in batches:
            m = as_matrix(batch.column("vector"), width)[:, axes]
            keys = hilbert_keys(np.clip((m - low) / step, 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS)
            yield table_of([*batch.schema.names, "curve"], [*batch.columns, (keys ^ np.uint64(1 << 63)).view(np.int64)])

    def number(batches):
        block, size, last = TaskContext.get().partitionId() << 33, 0, None
        for batch in batches:
            label = batch.column("label").to_numpy()
            cell = np.empty(len(label), np.int64)
            edges = np.flatnonzero(label[1:] != label[:-1]) + 1
            for a, b in zip([0, *edges], [*edges, len(label)] if len(label) else []):
                if label[a] != last:
                    block, size, last = block + 1, 0, label[a]
                nth = size + np.arange(b - a)
                cell[a:b] = block + nth // block_rows
                block, size = int(cell[b - 1]), int(nth[-1]) % block_rows + 1
                if size == block_rows:
                    block, size = block + 1, 0
            yield table_of([*batch.schema.names, "cell"], [*batch.columns, cell])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    n = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return classes.mapInArrow(add_key, f"{schema}, curve long").repartitionByRange(n, "label", "curve", "first") \
        .sortWithinPartitions("label", "curve", "first").drop("curve").mapInArrow(number, f"{schema}, cell long")


def _zones(blocks: DataFrame, width: int) -> DataFrame:
    """The least and greatest values of each block, in one vector. A block may have several zones that make it up."""
    def bounds(batches):
        for batch in batches:
            cell, m = batch.column("cell").to_numpy(), as_matrix(batch.column("vector"), width)
            first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))[:len(cell)])
            if len(first):
                both = np.hstack((np.minimum.reduceat(m, first), np.maximum.reduceat(m, first)))
                yield table_of(["block", "label", "zone"], [cell[first], batch.column("label").take(pa.array(first)), as_column(both)])

    return blocks.select("cell", "label", "vector").mapInArrow(bounds, "block long, label long, zone binary")


def _blocks_to_read(zones: DataFrame, anchors: DataFrame, width: int, same_label: bool) -> DataFrame:
    """``anchors`` once for each block, ``cell``, that may hold scores in one of their ``ranges``.

    ``ranges`` has the lowest and the highest score of each range, flattened.
    """
    pages = max(1, -(-zones.count() // PAGE_ZONES))

    def prepare(batch):
        both = as_matrix(batch.column("zone"), 2 * width)
        return batch.column("block").to_numpy(), batch.column("label").to_numpy(), both[:, :width].T, both[:, width:].T

    def choose(held, batch):
        block, label, low, high = held
        m, own = as_matrix(batch.column("vector"), width), batch.column("label").to_numpy()
        up, down = np.maximum(m, 0), np.minimum(m, 0)
        least, most = up @ low + down @ high, up @ high + down @ low
        wanted = np.zeros(least.shape, bool)
        ranges = [np.reshape(r, (-1, 2)) for r in batch.column("ranges").to_pylist()]
        for nth in range(max(map(len, ranges))):
            a, b = np.array([r[nth] if nth < len(r) else (np.inf, -np.inf) for r in ranges]).T[:, :, None]
            wanted |= (most >= a) & (least <= b)
        wanted &= (own[:, None] == label) == same_label
        row, zone = np.nonzero(wanted)
        row, cell = np.unique(np.stack((row, block[zone])), axis=1)
        return table_of(["cell", *names], [cell, *(batch.column(c).take(pa.array(row)) for c in names)])

    names = ["first", "label", "vector", "ranges"]
    asking = anchors.select(F.explode(F.expr(f"sequence(0L, {pages - 1}L)")).alias("cell"), *names)
    paged = zones.withColumn("cell", F.pmod(F.xxhash64("block"), F.lit(pages)))
    return meet(paged, asking, prepare, choose, "cell long, first long, label long, vector binary, ranges array<double>").distinct()


def _scores(blocks: DataFrame, asking: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` best scores in each of the ``ranges`` of each anchor: ``anchor``, ``top`` of the range, ``near``, ``score``."""
    def prepare(batch):
        return as_matrix(batch.column("vector"), width), batch.column("first").to_numpy()

    def answer(held, batch):
        vectors, ids = held
        anchors, names, ranges = *prepare(batch), [np.reshape(r, (-1, 2)) for r in batch.column("ranges").to_pylist()]
        score, found = anchors @ vectors.T, []
        for nth in range(max(map(len, ranges))):
            low, high = np.array([r[nth] if nth < len(r) else (np.inf, -np.inf) for r in ranges]).T[:, :, None]
            one, other = highest(np.where((score >= low) & (score <= high), score, -np.inf), k)
            top = first_of_each(one, score[one, other], ids[other], k)
            one, other = one[top], other[top]
            found.append((names[one], high[one, 0], ids[other], score[one, other]))
        return table_of(["anchor", "top", "near", "score"], [np.concatenate(c) for c in zip(*found)])

    best = F.row_number().over(Window.partitionBy("anchor", "top").orderBy(F.desc("score"), "near"))
    return meet(blocks.select("cell", "first", "vector"), asking.select("cell", "first", "vector", "ranges"), prepare, answer,
                "anchor long, top double, near long, score double").withColumn("turn", best).filter(F.col("turn") <= k).drop("turn")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, block_rows: int = 1024, id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """The hardest negatives for every anchor (a row for which ``is_anchor`` holds) and positive.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product. The
    positives of an anchor are the ``positives`` other rows of its label with the highest
    scores. The negatives are the ``negatives`` highest rows of other labels that score no more
    than the positive and at least ``least_percent`` percent of it, so none where the positive
    scores below zero. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows without id, label or vector, or with a null or non-finite component, take no part;
    shorter vectors count as ending in zeros. Equal vectors of one label are compared once. Of
    rows with the same id only the one with the greatest label and vector takes part. An empty table gives no rows. Scores are exact up
    to 2 ** 53.
    """
    named = rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                        F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(vector).alias("vector"))
    valid = usable_vectors(named.filter("id IS NOT NULL AND label IS NOT NULL"), "vector")
    width = longest(valid, "vector")
    if not width:
        return rows.sparkSession.createDataFrame([], RESULT)
    own = staged(one_row_per_id(pack_vectors(valid, "vector", width, lambda m: np.floor(m * scale)), "label"), "rows")
    classes = equal_vectors(own, max(positives + 1, negatives), "label")
    blocks = staged(_in_blocks(classes, width, block_rows), "blocks")
    zones = _zones(blocks, width)
    ids = blocks.select(F.col("first").alias("near"), "ids")
    asking = staged(own.filter("asks").select(F.col("id").alias("anchor_id"), "label", "vector")
                    .join(blocks.select("label", "vector", "first", "cell"), ["label", "vector"]), "anchors")
    anchors = asking.drop("anchor_id").distinct()

    # The best scores in an anchor's own block tell which others may hold better ones.
    everything = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    near = _scores(blocks, anchors.withColumn("ranges", everything), width, positives + 1).groupBy("anchor") \
        .agg(F.when(F.count("*") > positives, F.min("score")).otherwise(float("-inf")).alias("least"))
    better = anchors.drop("cell").join(near, F.col("first") == F.col("anchor")) \
        .withColumn("ranges", F.array("least", F.lit(float("inf"))))
    best = _scores(blocks, _blocks_to_read(zones, better, width, same_label=True), width, positives + 1)
    turn = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    chosen = staged(asking.select("anchor_id", "first").join(best, F.col("first") == F.col("anchor")).join(ids, "near")
                    .select("anchor_id", "anchor", "score", F.explode("ids").alias("id")).filter("id <> anchor_id")
                    .withColumn("turn", turn).filter(F.col("turn") <= positives)
                    .select("anchor_id", "anchor", F.col("id").alias("positive_id"), F.col("score").alias("top")), "positives")

    low = F.ceil(F.col("top").cast("long") * least_percent / 100).cast("double")
    ranges = chosen.filter("top >= 0").groupBy("anchor").agg(F.flatten(F.collect_set(F.array(low, "top"))).alias("ranges"))
    wanted = anchors.drop("cell").join(ranges, F.col("first") == F.col("anchor"))
    found = _scores(blocks, _blocks_to_read(zones, wanted, width, same_label=False), width, negatives)
    turn = F.row_number().over(Window.partitionBy("anchor", "top").orderBy(F.desc("score"), "negative_id"))
    hardest = found.join(ids, "near").select("anchor", "top", "score", F.explode("ids").alias("negative_id")) \
        .withColumn("rank", turn).filter(F.col("rank") <= negatives)
    return chosen.join(hardest, ["anchor", "top"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("top").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))
