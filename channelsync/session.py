"""Session settings and the shared work folder.

Jobs that cut lineage or keep state (queue snapshots, stream checkpoints) write under the
folder the cluster names in ``spark.checkpoint.dir``, or else under a new one on the
session's default Hadoop file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution with skew-join splitting and
# partition coalescing, and a UTC session so zone-free timestamps never shift.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A session without that setting gets a fresh folder on its default Hadoop file system,
    which all executors of a cluster share, and keeps it for later calls.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.FileSystem.get(conf).getUri().toString()
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/tmp/run-{uuid.uuid4().hex}")
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder, and return that folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of a folder's files and folders; none where there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in store.listStatus(hpath)] if store.exists(hpath) else []


def create_file(spark: SparkSession, path: str) -> None:
    """Make an empty file, which on every file system either exists or doesn't."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def materialize(df, path: str):
    """Write ``df`` as parquet under ``path`` and return it read back.

    Used where several outputs share one expensive stage: the stage runs once, later
    reads start from the written table, and a lost executor cannot force a recompute of
    the upstream plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
