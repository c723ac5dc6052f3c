"""Spark session and working-folder helpers.

Jobs that write tables or checkpoints put them under the shared folder named
by ``spark.checkpoint.dir``; on a cluster that setting must point at storage
every executor can reach. Only a local session without that setting gets a
private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Streaming state on disk. Without the second setting, every partition reserves megabytes before it holds a row.
DISK_STATE = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}

#: Every broadcast is built in the driver's memory, and sizes estimated from files may be far too low. A job with many
#: joins lets Spark broadcast only what looks this small.
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "1m"}


def build_session(master: str = "local[*]", app_name: str = "emporium", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local,
    a private folder is created and recorded in the session; on a cluster an
    unset value is an error, because a machine-local folder would lose data
    when an executor is lost.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="emporium-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = shared_root(spark).rstrip("/")
    path = f"{root}/emporium/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold session settings for a while; a stream keeps those it started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


T = TypeVar("T")


def run_side_by_side(tasks: Iterable[Callable[[], T]], max_workers: int = 4) -> list[T]:
    """Run independent Spark actions from a few driver threads and return their results in order.

    Spark schedules the jobs of different threads side by side, so several
    small writes (one per table or topic) share the executors instead of
    queueing one after another.
    """
    tasks = list(tasks)
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
