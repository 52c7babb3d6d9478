"""Spark session settings the reports are designed for, and the shared work folder.

The reports never create a session themselves; callers pass one in.  ``build_session``
is a convenience for scripts and tests.  ``work_dir`` hands out folders under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) for checkpoints, streaming
state and intermediate tables; the reports never use a machine-local temporary folder
unless Spark runs in local mode and no checkpoint folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution (coalescing, skew-join splitting,
# runtime broadcast conversion), shard columns kept as text, UTC session clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "memberlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only when it is unset and Spark runs in local
    mode is a fresh folder created (and recorded in the session) so that single-machine
    runs work; on a cluster an unset setting is an error rather than a silent fallback to
    a folder only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="memberlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
