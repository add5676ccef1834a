"""Whole texts as NumPy arrays inside Spark tasks.

Rows arrive as Arrow batches. A batch is worked on in slices of a few megabytes, so
a task needs memory for one slice, or for its longest text, and never for a whole
partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeprep.sources.tables import shared_root

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class _Powers:
    """Powers of the hash's base and of its inverse, which each process works out for itself."""

    def __init__(self):
        self.tables = np.empty((2, 0), np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def upto(self, n: int) -> np.ndarray:
        if self.tables.shape[1] < n:
            self.tables = np.ones((2, n + (1 << 18)), np.uint64)
            self.tables[:, 1:] = np.array([[_BASE], [_INVERSE]])
            np.multiply.accumulate(self.tables, axis=1, out=self.tables)
        return self.tables


_powers = _Powers()


class Texts:
    """The texts of some rows as one byte array: text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, column: pa.Array):
        if column.null_count:
            column = pc.fill_null(column, "")
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


class Words:
    """Words of some texts: where each starts and ends, its text's index and a 64-bit hash."""

    def __init__(self, texts: Texts, in_word: np.ndarray, fold: np.ndarray):
        inside = np.concatenate(([False], in_word[texts.data], [False]))
        edge = inside[1:] != inside[:-1]
        cut = texts.offsets[1:-1]  # a word never runs from one text into the next
        cut = np.unique(cut[inside[cut] & inside[cut + 1]]) if len(cut) else cut
        starts_ends = np.flatnonzero(edge)
        self.starts = np.sort(np.concatenate((starts_ends[0::2], cut)))
        self.ends = np.sort(np.concatenate((starts_ends[1::2], cut)))
        self.text = np.searchsorted(texts.offsets, self.starts, "right") - 1
        self.hashes = span_hashes(fold[texts.data], self.starts, self.ends)
        self.first = np.searchsorted(self.starts, texts.offsets)  # of each text, and the total

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words within one text, and the index of each run's first word."""
        if len(self) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        m = len(self) - n + 1
        h = self.hashes[:m].copy()
        for k in range(1, n):
            h = mix(h) + self.hashes[k:k + m]
        at = np.flatnonzero(self.text[:m] == self.text[n - 1:])
        return mix(h[at]), at


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each values[start:end], from one running sum over the array."""
    power, inverse = _powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32
#: Letters, digits and everything beyond ASCII.
LETTER_WORDS = byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
#: Everything but ASCII white space.
SPACED_WORDS = ~byte_table(b" \t\n\r\x0b\x0c")


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with SLICE_BYTES of text at most, or with a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    upto, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(docs: DataFrame, fn: Callable[[pa.RecordBatch], dict], result: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the columns that ``fn`` returns for slices of rows.

    ``result`` is their DDL. A column of ``docs`` that bears the name of a result is
    replaced by it. No shuffle takes place, and repeated rows stay repeated.
    """
    added = StructType.fromDDL(result)
    taken = {f.name.lower() for f in added}
    keep = [f.name for f in docs.schema if f.name.lower() not in taken]
    schema = StructType([f for f in docs.schema if f.name in keep] + list(added))
    kinds = {f.name: f.type for f in to_arrow_schema(added)}

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                new = fn(part)
                columns = [part.column(c) for c in keep]
                columns += [new[c] if isinstance(new[c], pa.Array) else pa.array(new[c], kinds[c]) for c in kinds]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *kinds])

    return docs.mapInArrow(run, schema)


def with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], used: tuple[str, ...] = ("text",),
                     added: tuple[str, ...] = ()) -> DataFrame:
    """``step(docs)`` with the columns of ``docs``, whatever names ``step`` gives to its own.

    ``step`` sees the columns in ``used`` under their names and all others under reserved
    ones. Its columns in ``added`` come last and replace columns of ``docs`` with these names.
    """
    names = {c: c if c in used else f"_own_{i}" for i, c in enumerate(docs.columns)}
    out = step(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]))
    return out.select(*[F.col(n).alias(c) for c, n in names.items() if c not in added], *added)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, so later steps
    neither compute it again nor depend on the executors that made it."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/lakeprep/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
