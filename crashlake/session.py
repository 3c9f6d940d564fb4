"""Session and work-folder helpers.

Jobs never choose a machine-local folder: anything they write outside the
paths the caller passes goes under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "crashlake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution, skew handling and a RocksDB state
    store switched on.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset and let the
    deployment decide; AQE coalesces small shuffle partitions and splits
    skewed ones at run time.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Streaming state (one entry per accident id for first-version
        # delivery) lives in RocksDB off the JVM heap, with changelog
        # checkpoints so a restart restores it quickly.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs write their own outputs under.

    ``spark.checkpoint.dir`` when the cluster names one, else the session's
    warehouse folder, which deployments place on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Set the checkpoint folder only when the session has none (tests)."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_root(spark: SparkSession, raw_dir: str, job: str) -> str:
    """A per-input, per-job folder under the checkpoint root.

    Jobs over different raw zones, or different jobs over the same zone,
    never share output folders.
    """
    tag = hashlib.sha1(raw_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/crashlake/{tag}/{job}"
