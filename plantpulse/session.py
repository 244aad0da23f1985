"""Spark session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; the session builder applies them and
# callers with their own session may apply them with ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Streams keep their state on disk, and each micro-batch stores only its changes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_CONF |= STATE_CONF

# Without Hadoop's native library, its default way to finish a checkpoint file in a mounted folder
# starts other programs for each one. Spark's plain way does not, and a rename replaces a file at
# once there. Spark's own checksums are left out, as Hadoop keeps some for every file in such a folder.
MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "plantpulse", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether a path is in a folder of the operating system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


@contextmanager
def stream_settings(spark: SparkSession, checkpoint: str, partitions: int | None = None) -> Iterator[None]:
    """Settings for a stream with this ``checkpoint`` that is started inside this context; afterwards
    the session has its own again. A restarted stream keeps the partitions of its checkpoint.

    Every micro-batch runs one task per shuffle partition, even for a few rows, and
    each stores its share of the state. So unless ``partitions`` are given, there are no
    more than cores."""
    name = "spark.sql.shuffle.partitions"
    most = partitions or min(int(spark.conf.get(name)), max(spark.sparkContext.defaultParallelism, 2))
    settings = STATE_CONF | {name: str(most)} | (MOUNTED_CHECKPOINT_CONF if _is_mounted(spark, checkpoint) else {})
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """For streams of many small files, which should run inside this context. Spark looks up
    the new files of a micro-batch again, each in a task of its own by default, which can take
    longer than reading them. Here every core has a few tasks for all of them."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 2 * max(spark.sparkContext.defaultParallelism, 2))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). In local mode, where every task runs on this
    machine, an unset folder is replaced by a new temporary one; a cluster
    without one is an error, because local folders are not shared."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="plantpulse-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
