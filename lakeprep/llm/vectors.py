"""Columns of vectors as matrices inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

#: Pairs of vectors that a task compares at once.
PAIRS = 1 << 21


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` whose vector is not null and holds finite components only."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return rows.filter(F.col(vector).isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False)))


def longest(rows: DataFrame, vector: str) -> int:
    """Components of the longest vector; 0 without any."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def pack_vectors(rows: DataFrame, vector: str, width: int, change: Callable[[np.ndarray], np.ndarray] = lambda m: m) -> DataFrame:
    """``rows`` with each vector as ``width`` little-endian doubles; shorter ones end in zeros.

    ``change`` is applied to the doubles first. Equal vectors have equal bytes.
    """
    others = [f for f in rows.schema if f.name != vector]

    def pack(batches):
        for batch in batches:
            column = batch.column(vector)
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            matrix, size = np.zeros((len(column), width)), np.diff(offsets)
            matrix[np.arange(width) < size[:, None]] = values[offsets[0]:offsets[-1]]
            matrix = change(matrix) + 0.0  # no negative zeros
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), as_column(matrix)],
                                             names=[*(f.name for f in others), vector])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), f"{vector} binary"])
    return rows.mapInArrow(pack, schema)


def as_column(matrix: np.ndarray) -> pa.Array:
    """Each line of a matrix of doubles as a binary value."""
    lines = np.ascontiguousarray(matrix, "<f8")
    step = lines.shape[1] * 8
    return pa.Array.from_buffers(pa.large_binary(), len(lines), [
        None, pa.py_buffer(np.arange(len(lines) + 1, dtype=np.int64) * step), pa.py_buffer(lines)]).cast(pa.binary())


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """The matrix whose lines a binary column holds."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, width))
    first = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    return np.frombuffer(column.buffers()[2], "<f8", len(column) * width, first).reshape(-1, width)


def one_row_per_id(packed: DataFrame, *also: str) -> DataFrame:
    """``id``, ``asks``, ``vector`` and ``also``: of rows with the same ``id``, the greatest."""
    return packed.groupBy("id").agg(F.max("asks").alias("asks"), F.max(F.struct(*also, "vector")).alias("row")) \
        .select("id", "asks", "row.*")


def equal_vectors(packed: DataFrame, keep: int, *also: str) -> DataFrame:
    """One row for all rows with the same ``vector`` (and ``also``): ``ids``, the ``keep`` smallest
    values of ``id`` in order, and the first of them, ``first``. Tasks drop other copies before they send rows.
    """
    turn = F.row_number().over(Window.partitionBy("vector", *also).orderBy("id"))
    few = packed.select("id", "vector", *also).withColumn("turn", turn).filter(F.col("turn") <= keep)
    return few.groupBy("vector", *also).agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("first", F.col("ids")[0])


def meet(held: DataFrame, asking: DataFrame, prepare: Callable, answer: Callable, result: str) -> DataFrame:
    """``answer(prepare(rows of held), rows of asking)`` for the rows that share a ``cell``.

    Both tables have a column ``cell``. A task keeps the held rows of one cell and takes the
    asking ones as they come, PAIRS pairs at a time, so only the held rows of a cell need a bound.
    """
    both = held.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(batches):
        cell, rows, ready = None, [], None
        for batch in batches:
            at, asks = batch.column("cell").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((at[1:] != at[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(at)] if len(at) else []):
                if at[a] != cell:
                    cell, rows, ready = at[a], [], None
                if not asks[a]:
                    rows.append(batch.slice(a, b - a))
                elif rows:
                    if ready is None:
                        ready = prepare(pa.Table.from_batches(rows).combine_chunks().to_batches()[0])
                    step = max(1, PAIRS // sum(r.num_rows for r in rows))
                    yield from (answer(ready, batch.slice(c, min(step, b - c))) for c in range(a, b, step))

    return both.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(run, result)


def highest(score: np.ndarray, k: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of all scores that reach the k-th highest of their line less ``slack``; -inf never does."""
    least = np.partition(score, score.shape[1] - k, axis=1)[:, -k, None] if score.shape[1] > k else -np.inf
    return np.nonzero((score >= least - slack) & (score > -np.inf))


def first_of_each(line: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` best scores of each line stand, best first, ties to smaller ids."""
    order = np.lexsort((ids, -score, line))
    line = line[order]
    return order[np.arange(len(line)) - np.searchsorted(line, line) < k]


def table_of(schema: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=schema)
