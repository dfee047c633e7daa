"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "hoopla.store.dir"


def build_session(
    app_name: str = "hoopla",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings these jobs assume.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    converts joins to broadcast only after measuring the real size of a side,
    and splits skewed join partitions.  Timestamps are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext or ``spark.checkpoint.dir``.  When neither is
    set, a local session uses a folder below the store root, and a cluster
    raises an error.  Jobs that cut lineage or keep streaming progress write
    below it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not path:
        path = store_root(spark).rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def store_root(spark: SparkSession) -> str:
    """Root of the analytical store: ``hoopla.store.dir`` or the SQL warehouse."""
    path = spark.conf.get(STORE_CONF, None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/hoopla"
    return path


def fresh_run_dir(spark: SparkSession, kind: str) -> str:
    """A new, empty folder in the store for one run of a job."""
    return f"{store_root(spark)}/runs/{kind}-{uuid.uuid4().hex}"


def join_path(root: str, *parts: str) -> str:
    """Join path pieces without touching URI schemes such as ``file:`` or ``s3a:``."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked through Spark's Hadoop file system (local or remote)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
