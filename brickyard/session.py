"""Spark session settings and the shared working folder.

Jobs that store tables (the report export, the dashboard build, the nightly
loads and the streams) write under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder is on shared storage, so a
lost executor or a restarted driver finds every stored table again. Only a
session without that setting, such as a local test run, gets a folder of its
own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The city stream keeps every clean line in its de-duplication state (late lines are
# never dropped), so state lives in RocksDB on local disk, not on the heap, and
# all of an executor's stores share one bounded piece of memory. Counting the
# stored rows would cost a second look-up for each line.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.maxMemoryUsageMB": "500",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}

# Settings tuned for the analytics jobs. AQE re-plans joins at run time: a
# dimension that turns out small after filtering becomes a broadcast, and a
# partition swollen by a hot key (one product takes a tenth of all lines) is
# split by the skew-join rule. Broadcasts stay behind Spark's size check.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **STATE_CONF,
}


def build_session(app_name: str = "brickyard", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set in a local run, a fresh folder is made and registered as
    the checkpoint folder, so later calls in the session agree; on a cluster
    the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                           "executors cannot write to a folder on the driver's machine")
    local = tempfile.mkdtemp(prefix="brickyard-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored_dir(spark: SparkSession, job: str) -> str:
    """The folder under the shared folder where a job's output stays; each run replaces the last one's."""
    return f"{shared_dir(spark)}/stored/{job}"
