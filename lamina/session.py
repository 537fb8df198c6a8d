"""Spark session settings and shared work locations.

Every job in this package runs on a plain ``SparkSession``. The settings below
are the ones the jobs rely on: UTC dates, adaptive query execution (runtime
re-planning of joins, skew splitting and partition coalescing) and a bounded
broadcast threshold so that only genuinely small lookup tables are broadcast.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`. The two broadcast thresholds are
#: the size check behind every broadcast join: at planning Catalyst broadcasts a
#: side only when its estimated size is under 10 MB (file-size estimates can
#: understate decoded size several-fold), and at run time AQE turns a shuffle
#: join into a broadcast only when the side's actual shuffled size is under 64 MB.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A value that does not fit its declared type fails a load instead of becoming null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Tables are partitioned by day, so a year is a few hundred folders. List
    # up to this many on the driver; beyond it Spark lists with a distributed
    # job whose parallelism is capped below.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str | None = None, app_name: str = "lamina",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Only this function changes settings: a session that the caller built keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. A session without one gets a fresh folder only
    when it runs in local mode (tests, notebooks); elsewhere it is an error,
    because a machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for "
                "checkpoints and work tables")
        configured = tempfile.mkdtemp(prefix="lamina-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder.

    Jobs that must write a table but were not given a target use this, so their
    output lives on shared storage and never collides with another run.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/lamina-work/{name}-{uuid.uuid4().hex[:12]}"
