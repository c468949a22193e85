"""Spark session and lake-location helpers.

Jobs never pick storage on their own: the lake root comes from the session's configuration
(``spark.marketlake.lake.root``), else from the shared ``spark.checkpoint.dir`` the cluster
names. A private temporary folder is used only when Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.marketlake.lake.root"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (deduplication keys, running aggregates) grows with the data; RocksDB
    # keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "marketlake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution and a UTC session clock.

    On a cluster, pass no master and let ``spark-submit`` decide; size
    ``spark.sql.shuffle.partitions`` for the data (about 128-256 MB per shuffle partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    return value.rstrip("/") if value else None


def lake_root(spark: SparkSession) -> str:
    """Root folder (or URI) of the lake: ``raw/``, ``trusted/`` and ``refined/`` live here."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return f"{shared}/marketlake"
    if _is_local(spark):
        root = tempfile.mkdtemp(prefix="marketlake-lake-")
        spark.conf.set(LAKE_ROOT_CONF, root)
        return root
    raise RuntimeError(
        f"no lake location: set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder"
    )


def new_run_root(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/runs/{job_name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/Dataset checkpoints have a shared home; set one only when none is named."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    shared = checkpoint_dir(spark)
    if shared is None:
        shared = f"{lake_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(shared)
    return spark.sparkContext.getCheckpointDir() or shared
