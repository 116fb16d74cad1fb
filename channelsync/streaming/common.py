"""Shared pieces of the streaming jobs: file sources and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from channelsync.session import is_folder
from channelsync.sources.tables import table_path


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files: int | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """A file stream of one table's rows, with the table's schema.

    By default the stream reads the table itself: the files in the folder ``<name>.parquet``,
    or the files ``<name>*.parquet`` where there is no such folder. With ``arrivals_dir`` it
    reads every parquet file landing there.
    """
    table = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if arrivals_dir is None and is_folder(spark, table):
        arrivals_dir = table
    if arrivals_dir is None:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet((arrivals_dir or tables_dir).rstrip("/"))


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    processing_time: str | None = None,
) -> None:
    """Run ``handler`` once per micro-batch.

    By default everything available now is processed and the query stops, which suits
    scheduled incremental runs. With ``processing_time`` (such as "1 minute") the query
    keeps running as a service until it is stopped.
    """
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
