"""Session settings and the shared work folder used by writing and streaming jobs."""

from __future__ import annotations

import logging
import os
import re
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job assumes: UTC wall clock, adaptive execution with skew handling,
# Arrow for pandas exchange, and the RocksDB state store that keyed stream state needs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles start with many partitions, and small ones are merged as they are read. So tasks grow in
    # number with the tables, not in memory: events take some thirty times their shuffled size there.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "500",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # A task that reads a table keeps its rows in memory until it has sorted them for the shuffle, and
    # events are stored in a tenth of the bytes that they take there.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

PARTITION_SETTINGS = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                      "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                      "spark.sql.files.maxPartitionBytes")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventkit", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable settings on an existing session (timezone stays the caller's)."""
    apply_partition_conf(spark)
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.streaming.stateStore.providerClass",
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"):
        try:
            spark.conf.set(key, DEFAULT_CONF[key])
        except Exception:  # some settings are static on managed clusters
            log.debug("could not set %s", key)


def apply_partition_conf(spark: SparkSession) -> None:
    """Let reads and shuffles be cut by size, unless the session says itself how they are."""
    for key in PARTITION_SETTINGS:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, DEFAULT_CONF[key])


def use_keyed_state(spark: SparkSession) -> None:
    """Let streams that this session starts keep lists, maps and timers per key.

    Of Spark's state stores only RocksDB holds them. A RocksDB store that the session names already
    stays, and a stream that goes on from a checkpoint keeps the store that it began with.
    """
    store = "spark.sql.streaming.stateStore.providerClass"
    if "RocksDB" not in spark.conf.get(store, ""):
        spark.conf.set(store, DEFAULT_CONF[store])


def carry_code(processor: object) -> None:
    """Let a stream's stateful processor carry the code of its module with it.

    Spark loads the processor not only in tasks but also in a Python process beside the driver, which
    sees none of the files added to the session. There the module could be imported only if the
    application happened to be started in its folder.
    """
    cloudpickle.register_pickle_by_value(sys.modules[type(processor).__module__])


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, sinks and checkpoints: the session's spark.checkpoint.dir.

    On a cluster this must name shared storage, and leaving it unset is an error. Only for a
    local master a fresh local folder is created and registered as the checkpoint directory.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eventkit-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if context_dir is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/eventkit/{name}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Operators that run caller Python (pandas functions, stateful processors) pickle
    references to this package; on a cluster the package would normally be shipped with
    --py-files, and this does the same from inside the session. The archive is built in
    memory and written through Hadoop's file system API to a fresh folder under the work
    root, so it lands on the cluster's shared storage.
    """
    sc = spark.sparkContext
    if getattr(sc, "_eventkit_shipped", False):
        return
    import io
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = new_work_dir(spark, "package") + "/eventkit.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(archive)
    sc._eventkit_shipped = True
