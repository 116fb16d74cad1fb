"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelsync.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Count and order-free sum of hashes: equal for equal sets of edges."""
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (long columns ``u`` and ``v``) to the smallest node it reaches.

    Returns ``node`` and ``component``, one row per node that has an edge to another node;
    loops and rows with a null end are ignored, and an empty table gives an empty result.

    Each round hangs every node's larger neighbours, then its smaller ones, under the
    smallest node it sees, until all trees are stars. Only minima are gathered per node, so
    a node with very many neighbours is combined before the shuffle. Every round is
    checkpointed, which keeps plans short and survives lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = small.where("u <> v").distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
