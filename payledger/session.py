"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution with skew handling, UTC
# wall clock, and ANSI arithmetic (overflow raises instead of wrapping).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster (hundreds of executors, tables of many
# terabytes): let AQE coalesce small shuffle partitions and split skewed ones,
# aim shuffle partitions at a few hundred megabytes, read files in splits of
# the same size, and keep streaming state in RocksDB (off-heap, spills to
# local disk).  Tune ``spark.sql.shuffle.partitions`` to input size / 256 MB.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "payledger", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` defaults to the one
    the environment gives (``spark-submit``), else Spark's own default."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written intermediate tables and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set on the SparkContext).  On a cluster, jobs never fall back to a
    machine-local folder: without a shared folder they refuse to run.  A
    single-machine session (``local`` master) whose folder is unset gets a
    fresh temporary folder, since there the local disk is the shared one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payledger-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/payledger/{job}/{uuid.uuid4().hex}"
