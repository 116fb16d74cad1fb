"""Per-message outputs kept as a run log with latest-run-wins reads.

Each run writes one folder per output (``<output>/run_id=<id>``), then the ids of the messages
that it processed (``_messages/run_id=<id>``) and, last of all, an empty file in ``_committed`` with
its id as name. Readers and later runs go by these records alone, so what an interrupted run left
is never seen, and its messages count as not processed. A committed run isn't repeated.

A reader keeps, for every message, the rows of the latest run that processed it, so
re-processing a message replaces its rows, even when the new run produces none. This needs one
write per output and run, instead of one folder per message.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from channelsync.session import create_file, names_in

MESSAGES, COMMITTED = "_messages", "_committed"


def new_run_id() -> int:
    """A run id that grows with the wall clock (milliseconds)."""
    return time.time_ns() // 1_000_000


def committed_runs(spark: SparkSession, out_dir: str) -> list[int]:
    """The ids of the runs that were finished, in order."""
    return sorted(int(name) for name in names_in(spark, f"{out_dir}/{COMMITTED}") if name.isdigit())


def write_run(df: DataFrame, path: str, run_id: int, *folders: str) -> DataFrame:
    """Write one run's rows of an output and return them read back; unseen by others until the commit.

    ``folders`` are columns by which the rows are stored apart.
    """
    df.write.mode("overwrite").partitionBy(*folders).parquet(f"{path}/run_id={run_id}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/run_id={run_id}")


def commit_run(spark: SparkSession, out_dir: str, run_id: int, messages: DataFrame | None = None) -> None:
    """Record that a run has written all of its outputs, for ``messages`` where it is about these."""
    if messages is not None:
        messages.select("message_id").distinct().write.mode("overwrite").parquet(f"{out_dir}/{MESSAGES}/run_id={run_id}")
    create_file(spark, f"{out_dir}/{COMMITTED}/{run_id}")


def committed_rows(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    """The rows of an output, with their ``run_id``, that finished runs wrote."""
    fields = StructType([*schema.fields, StructField("run_id", LongType())])
    runs = committed_runs(spark, out_dir)
    if not runs:
        return spark.createDataFrame([], fields)
    known = F.broadcast(spark.createDataFrame([(r,) for r in runs], "run_id long"))  # one number for each run
    return spark.read.schema(fields).parquet(f"{out_dir}/{name}").join(known, "run_id", "left_semi")


def processed_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """(message_id, run_id) of the messages that finished runs processed."""
    return committed_rows(spark, out_dir, MESSAGES, StructType([StructField("message_id", LongType())]))


def latest_rows(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    """The rows of an output, with their ``run_id``, that each message's latest run wrote."""
    latest = processed_messages(spark, out_dir).groupBy("message_id").agg(F.max("run_id").alias("run_id"))
    return committed_rows(spark, out_dir, name, schema).join(latest, ["message_id", "run_id"], "left_semi")


def read_latest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of each message's latest run; empty when no run has finished yet."""
    return latest_rows(spark, *path.rsplit("/", 1), schema).drop("run_id")
