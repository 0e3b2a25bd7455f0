"""Session helpers: a local session for trying the jobs, and the shared work folder.

Jobs that write (snapshots, exports, stream state) put their output under
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder is shared storage reachable by every executor; the helpers never fall
back to a machine-local folder there.  Only a local-mode session without the
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


# Settings the jobs are designed for on a large cluster.  Shuffles start
# with many partitions and Adaptive Query Execution coalesces them to about
# the advisory size once it has seen the real map output, splits skewed join
# partitions (a hot customer or seller), and turns joins into broadcasts at
# runtime only when a side proves small.  Stream state lives in RocksDB on
# local disk instead of the executor heap.
RECOMMENDED_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# On a cluster reading about 100 TB, start shuffles with enough partitions
# that each holds at most a few hundred MB before coalescing.
CLUSTER_SHUFFLE_PARTITIONS = 20_000


def cluster_settings(shuffle_partitions: int = CLUSTER_SHUFFLE_PARTITIONS) -> dict[str, str]:
    """The recommended settings plus the initial shuffle partition count."""
    return {**RECOMMENDED_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions)}


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session sized for a laptop or a test run, with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("orderlens")
    for key, value in cluster_settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    The same folder backs ``DataFrame.checkpoint()``.  When the setting is
    absent in local mode a new folder is made and set as the checkpoint
    folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # checkpoint() writes under the context's folder; make sure it is this one.
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="orderlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
