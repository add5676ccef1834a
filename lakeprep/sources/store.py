"""Tables that are replaced part by part and become visible together.

A table's rows lie in parts, such as one load date or one range of ids. A write replaces the
parts that it names and leaves the others where they are. A commit is one small file that
lists, for every table, which parts are live and where; it appears only after all tables are
written. A job that stops before its commit thus changes nothing for readers, and readers
open live files only. Old files are left to the storage layer's retention rules.

Merging a table puts the rows of many parts into few large files, sorted by part. Such parts
can still be read and replaced one by one: readers leave out the rows of those replaced since.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeprep.sources.tables import _fs, _next_version, list_versions, path_names

COMMITS = "_commits"
ROWS = "rows"  # the table of a folder that holds a single one
WHOLE = ""  # the part of a table that is always replaced as a whole
MERGED = "merged="  # starts the names of folders whose files hold many parts each
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


class Store:
    """The tables under ``root`` as of the last commit, and the writes since then."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        versions = list_versions(spark, f"{self.root}/{COMMITS}")
        self.version = versions[-1] if versions else 0
        state = {"tables": {}, "notes": {}}
        if versions:
            state = json.loads(spark.read.text(f"{self.root}/{COMMITS}/version={self.version:06d}", wholetext=True).first()[0])
        self.tables: dict[str, dict] = state["tables"]
        self.notes: dict = state["notes"]
        self._attempt = f"{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def read(self, name: str, parts: Iterable | None = None) -> DataFrame | None:
        """The live rows of a table, or of some parts of it; None if it was never written.

        A column that only some parts have is NULL in the others.
        """
        table = self.tables.get(name)
        if table is None:
            return None
        schema = StructType.fromJson(table["schema"])
        wanted = None if parts is None else {_folder(table["by"], p) for p in parts}
        live = {part: place for part, place in table["parts"].items() if wanted is None or part in wanted}
        apart = [f"{self.root}/{name}/{place}/{part}".rstrip("/") for part, place in live.items() if not place.startswith(MERGED)]
        found = [self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*apart)] if apart else []
        for merged in sorted({place for place in live.values() if place.startswith(MERGED)}):
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{merged}")
            found.append(rows.filter(_within(schema, table["by"], [part for part, place in live.items() if place == merged])))
        if not found:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.union, [rows.select(*[F.col(f"`{c}`") for c in schema.names]) for rows in found])

    def replace(self, name: str, rows: DataFrame, by: str | None = None, parts: Iterable | None = None) -> DataFrame:
        """Write ``rows`` as the new content of a table, or of the given ``parts``; return the table.

        ``by`` names the column whose values are the parts. A part without rows becomes empty.
        Others see nothing of it before ``commit``.
        """
        old = self.tables.get(name)
        place = f"write={self._attempt}-{uuid.uuid4().hex[:4]}"
        writer = rows.write
        (writer.partitionBy(by) if by else writer).parquet(f"{self.root}/{name}/{place}")
        written = {p for p in path_names(self.spark, f"{self.root}/{name}/{place}") if "=" in p} if by else {WHOLE}
        live, schema = {}, rows.schema
        if parts is not None and old is not None:
            gone = {_folder(by, p) for p in parts}
            live = {part: at for part, at in old["parts"].items() if part not in gone}
            before = StructType.fromJson(old["schema"])
            new = {f.name.lower() for f in before}
            schema = StructType(list(before) + [f for f in schema if f.name.lower() not in new])
        self.tables[name] = {"by": by, "schema": schema.jsonValue(), "parts": live | {part: place for part in sorted(written)}}
        return self.read(name)

    def commit(self, **notes) -> None:
        """Make all writes visible at once, with ``notes`` for the next job.

        Fails if another job has committed since this store was opened, as its writes would be lost.
        """
        commits = f"{self.root}/{COMMITS}"
        if list_versions(self.spark, commits)[-1:] != ([self.version] if self.version else []):
            raise RuntimeError(f"another job has changed {self.root}; open it anew and repeat the writes")
        self.notes |= notes
        text = json.dumps({"tables": self.tables, "notes": self.notes})
        number = _next_version(self.spark, commits)  # a commit that was stopped midway has used up its number
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{commits}/version={number:06d}")
        self.version = number
        self._attempt = f"{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def merge_files(self, name: str) -> DataFrame:
        """Rewrite the live parts of a table into few large files, sorted by part. Readers see the same rows.

        A part that holds most of the rows is spread over several files.
        """
        table = self.tables[name]
        if table["parts"]:
            place = f"{MERGED if table['by'] else 'write='}{self._attempt}-{uuid.uuid4().hex[:4]}"
            order = [*([f"`{table['by']}`"] if table["by"] else []), "_place"]
            rows = self.read(name).withColumn("_place", F.monotonically_increasing_id())
            rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place").write.parquet(f"{self.root}/{name}/{place}")
            self.tables[name] = table | {"parts": dict.fromkeys(table["parts"], place)}
        return self.read(name)

    def unused(self, name: str) -> list[str]:
        """Folders of a table in which nothing is live: replaced rows, and writes that were not committed (yet)."""
        live = set(self.tables[name]["parts"].values())
        return sorted(f"{self.root}/{name}/{place}" for place in path_names(self.spark, f"{self.root}/{name}") if "=" in place and place not in live)


def _within(schema: StructType, by: str, parts: list[str]) -> Column:
    """Whether a row belongs to one of some parts."""
    values = [part.split("=", 1)[1] for part in parts]
    inside = F.col(f"`{by}`").isin(*[F.lit(v).cast(schema[by].dataType) for v in values if v != NULL_PART])
    return inside | F.col(f"`{by}`").isNull() if NULL_PART in values else inside


def _folder(by: str | None, value) -> str:
    return WHOLE if by is None else f"{by}={NULL_PART if value is None else value}"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table: ``<folder>/<name>.parquet``, or a landed folder ``<folder>/<name>``."""
    base = f"{folder.rstrip('/')}/{name}"
    fs, path = _fs(spark, base + ".parquet")
    if fs.exists(path):
        return spark.read.parquet(base + ".parquet")
    landed = Store(spark, base).read(ROWS)
    return spark.read.parquet(base) if landed is None else landed


def source_state(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """A digest of the files that some raw tables consist of; it changes whenever one is written."""
    found = []
    for name in names:
        base = f"{folder.rstrip('/')}/{name}"
        for place in (f"{base}.parquet", f"{base}/{COMMITS}", base):
            fs, path = _fs(spark, place)
            if fs.exists(path):
                found += sorted(f"{name} {s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(path))
                break
    return hashlib.sha1("\n".join(found).encode()).hexdigest()


def write_days(rows: DataFrame, days: Iterable, table_root: str) -> None:
    """Replace the rows of the load dates ``days`` in a table that is kept by ``load_date``.

    A date without rows becomes empty. Readers see all of it or nothing.
    """
    store = Store(rows.sparkSession, table_root)
    store.replace(ROWS, rows, "load_date", days)
    store.commit()
