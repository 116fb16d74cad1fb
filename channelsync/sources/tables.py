"""Scan of the back-office tables.

Each table is one parquet dataset named after it under a base folder. Reads are lazy, so
Catalyst prunes columns and pushes filters into the parquet scan of whatever the
operators select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelsync.session import apply_recommended_conf

TABLE_NAMES = (
    "products",
    "stock_levels",
    "stock_changes",
    "aliases",
    "partners",
    "price_lines",
    "pricelists",
    "carriers",
    "currencies",
    "variant_responses",
    "edi_messages",
    "purchase_orders",
    "write_responses",
    "new_messages",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of the back-office extract."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazily opened tables under one folder; ``override`` swaps in another DataFrame.

    Opening a folder gives the session the settings that the jobs rely on.
    """

    def __init__(self, spark: SparkSession, base_dir: str, **overrides: DataFrame):
        apply_recommended_conf(spark)
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__.setdefault("_frames", {})
        if name not in frames:
            frames[name] = read_table(self.spark, self.base_dir, name)
        return frames[name]

    def override(self, **frames: DataFrame) -> Tables:
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base_dir, **merged)
