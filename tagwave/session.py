"""Spark session settings and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE coalesces the many small shuffle
# partitions of a small run and splits skewed ones of a large run; RocksDB keeps
# streaming state, such as the ids of recent posts, off the JVM heap when it has
# very many keys, and its changelog checkpointing commits only the changes of
# each micro-batch.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tagwave",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings above."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Work folders chosen for local sessions without a checkpoint setting, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage that every executor and the driver
    can reach. Only a local-mode session without the setting gets a fresh folder
    of its own (also used for RDD checkpoints), kept for the application's life
    so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tagwave jobs")
    root = tempfile.mkdtemp(prefix="tagwave-")
    sc.setCheckpointDir(os.path.join(root, "rdd"))
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, start
    from the files. The folder goes when the session's file system is closed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
