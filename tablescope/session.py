"""Session helpers.

Library operators never change session settings; these helpers are for
scripts, tests and notebooks that build their own local session, and for jobs
that need a shared folder to cut lineage or keep streaming checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "tablescope") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _checkpoint_base(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint()`` writes to, from the cluster's settings.

    ``spark.checkpoint.dir`` (or a directory set on the context) is used as is.
    Only when neither is set, as in a local test session, a new folder under the
    system temporary directory is registered with ``setCheckpointDir``; a cluster
    without either is refused.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    base = _checkpoint_base(spark)
    if not base:
        if not (spark.sparkContext.master + "[").startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="tablescope-ckpt-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` or the context's checkpoint
    directory; when neither is set (local tests) one is created first.
    """
    base = _checkpoint_base(spark) or ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")
