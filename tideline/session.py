"""Session helpers: shared storage for written tables and a recommended configuration."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a production session should carry; they are applied only by
#: ``build_session`` and never forced onto a session handed to the library.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keys that streams remember stay on disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("tideline")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When the
    setting is absent and the session runs in local mode (tests, laptops), a
    fresh temporary folder is created and registered; on a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tideline-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tideline/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str = "materialized"):
    """Write ``df`` once as a Parquet table in the shared folder and continue from it.

    Used where one intermediate result feeds several branches of a plan (for
    example the indicator base of a sweep, read by the bar join and by the
    prefix-sum lookup), so it is computed once.  The written table cuts the
    lineage, survives the loss of executors, and is read back column-pruned.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
