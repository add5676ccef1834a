"""Continuous landing of daily feed files with Structured Streaming.

The file source picks up each new ``<feed>_YYYYMMDD.csv`` once; the Parquet file
sink commits every micro-batch atomically through its metadata log, and the
checkpoint records which files were read. Together they land each file exactly
once across stops and restarts. The result is the batch landing layout: text
columns, ``ingestion_timestamp`` (the micro-batch clock), ``source_filename`` and
``load_date`` taken from the file name, partitioned by ``load_date``. Such a stream lands one
layout: a file with another header stops it, before any value gets under a wrong name.

:func:`start_routed_landing` lands files of many feeds whatever their headers. Its stream only
tells which files are new; each micro-batch lands them by their own headers, as batch landing
does, and a replayed one replaces the same load dates.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep.sources import bronze as B
from lakeprep.sources.tables import run_each


def feed_stream(spark: SparkSession, watch_dir: str, feed: str, columns: Sequence[str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of a feed's files arriving in ``watch_dir``, with audit columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", B.EMPTY_MARK)
        .option("pathGlobFilter", B.file_glob(feed))
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(watch_dir)
    text = df.select(
        *[F.when(F.col(c) == B.EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns],
        F.col("_metadata.file_name").alias("source_filename"),
    )
    return B.with_audit(text, F.current_timestamp())


def start_landing(spark: SparkSession, watch_dir: str, feed: str, columns: Sequence[str], bronze_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Start landing ``feed`` into ``<bronze_dir>/<feed>``; progress lives in ``checkpoint_dir``."""
    writer = (
        feed_stream(spark, watch_dir, feed, columns, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("load_date")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(f"{bronze_dir.rstrip('/')}/{feed}")


def start_routed_landing(spark: SparkSession, watch_dir: str, feeds: Mapping[str, Sequence[str]], bronze_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Start landing the files of all ``feeds`` (feed: expected columns), each value under its own column name.

    A new header never ends the stream; it is kept with the feed, so that
    :func:`lakeprep.sources.bronze.landed_drift` reports it once. Files of no feed are left alone.
    """
    files = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option("pathGlobFilter", "*.csv")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(watch_dir).select("path"))

    def land(batch: DataFrame, batch_id: int) -> None:
        arrived: dict[str, list[str]] = {}
        for (path,) in batch.collect():
            name = re.fullmatch(r"(\w+)_[0-9]{8}\.csv", path.rsplit("/", 1)[-1])
            if name and name[1] in feeds:
                arrived.setdefault(name[1], []).append(path)
        clock = dt.datetime.now()
        run_each(lambda feed: B.land_feed(batch.sparkSession, arrived[feed], feed, feeds[feed], bronze_dir, clock), arrived)

    return files.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(land).start()
