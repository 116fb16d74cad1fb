"""Order-dependent numbering and running values without funnelling a group into one task.

A plain ``row_number()`` over ``partitionBy(group)`` sorts a whole group in one task,
which does not scale when a group (one price list, one route) holds a large share of the
data. Here the rows are range-partitioned on (group, order) instead; each range partition
numbers its own rows, and a small table of per-partition counts supplies the offset of
every partition, so the work stays spread over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelsync.session import ensure_checkpoint_dir

_PID = "__range_part"


def _range_partitioned(df: DataFrame, cols: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition ``df`` and record each row's partition, checkpointed once.

    Range boundaries come from a sample whose seed depends on the plan, so two branches
    that read an un-materialised range exchange can disagree on which partition a row
    is in. Checkpointing fixes one assignment for every later read and cuts lineage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *cols).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def positions_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group, in ascending order.

    Ties in ``order_cols`` get consecutive positions in no fixed order.
    """
    ranged = _range_partitioned(df, [F.col(c) for c in group_cols + order_cols], partitions)
    counts = ranged.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, *group_cols, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    local = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols)
    numbered = ranged.withColumn("__local", F.row_number().over(local) - 1)
    return (
        numbered.join(offsets, [_PID, *group_cols], "inner")
        .withColumn(out_col, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop(_PID, "__local", "__offset")
    )


def running_totals(
    df: DataFrame, group_cols: list[str], order_cols: list[str], totals: dict[str, str], partitions: int | None = None
) -> DataFrame:
    """Add sums over the rows of a group up to and including each row, in ascending order.

    ``totals`` maps each new column to the one that it sums. Groups aren't null, and
    ``order_cols`` are unique within a group.
    """
    ranged = _range_partitioned(df, [F.col(c) for c in group_cols + order_cols], partitions)
    sums = ranged.groupBy(_PID, *group_cols).agg(*[F.sum(v).alias(f"__{name}") for name, v in totals.items()])
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(_PID, *group_cols, *[F.sum(f"__{name}").over(before).alias(f"__{name}") for name in totals])
    here = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(here).alias(name) for name, v in totals.items()])
    summed = {name: F.coalesce(F.col(f"__{name}"), F.lit(0)) + F.coalesce(F.col(name), F.lit(0)) for name in totals}
    return local.join(carry, [_PID, *group_cols]).withColumns(summed).drop(_PID, *[f"__{name}" for name in totals])


def max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the greatest ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` must be unique. Rows with no predecessor get null.
    """
    ranged = _range_partitioned(df, [F.col(order_col)], partitions)
    part_max = ranged.groupBy(_PID).agg(F.max(value_col).alias("__pmax"))
    earlier_parts = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select(_PID, F.max("__pmax").over(earlier_parts).alias("__carry"))
    earlier_rows = Window.partitionBy(_PID).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.max(value_col).over(earlier_rows))
    return (
        local.join(F.broadcast(carry), _PID, "left")
        .withColumn(out_col, F.greatest("__carry", "__local"))
        .drop(_PID, "__local", "__carry")
    )


def next_at_or_after(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    out_col: str,
    partitions: int | None = None,
    value: str | None = None,
) -> DataFrame:
    """Forward as-of join: for each distinct (key, probe_time) the least ``event_time`` of
    the same key at or after it (null when none).

    With ``value``, the least of that timestamp column over those events instead; the two
    sides may then be placed by any other type than a time.

    Both sides are unioned and range-partitioned on (key, time), so a key with many
    probes and events is split over several tasks. Each partition takes a suffix minimum
    of its own rows; a small per-(partition, key) table carries the minimum of later
    partitions of the same key.
    """
    probe_rows = probes.select(
        F.col(key).alias("__k"), F.col(probe_time).alias("__t"), F.lit(0).alias("__side"),
        F.lit(None).cast("timestamp_ntz").alias("__e"),
    ).distinct()
    event_rows = events.filter(F.col(event_time).isNotNull()).select(
        F.col(key).alias("__k"), F.col(event_time).alias("__t"), F.lit(1).alias("__side"),
        F.col(value or event_time).cast("timestamp_ntz").alias("__e"),
    )
    ranged = _range_partitioned(
        probe_rows.unionByName(event_rows), [F.col("__k"), F.col("__t"), F.col("__side")], partitions
    )
    later_rows = (
        Window.partitionBy(_PID, "__k").orderBy("__t", "__side").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    local = ranged.withColumn("__local", F.min("__e").over(later_rows)).filter(F.col("__side") == 0)
    part_min = ranged.groupBy(_PID, "__k").agg(F.min("__e").alias("__pmin"))
    later_parts = Window.partitionBy("__k").orderBy(_PID).rowsBetween(1, Window.unboundedFollowing)
    carry = part_min.select(_PID, "__k", F.min("__pmin").over(later_parts).alias("__carry"))
    return local.join(carry, [_PID, "__k"], "left").select(
        F.col("__k").alias(key), F.col("__t").alias(probe_time), F.least("__local", "__carry").alias(out_col)
    )
