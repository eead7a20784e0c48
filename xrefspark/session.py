"""Session helpers: the shared checkpoint folder and per-run output folders.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. Only when the session has none do they fall
back to the warehouse's path on the default file system.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from its own settings if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Without its scheme the path lies on the cluster's default file system, also
        # where the warehouse setting was filled in as a folder of this machine.
        configured = urlparse(spark.conf.get("spark.sql.warehouse.dir")).path.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{uuid.uuid4().hex}/{name}"


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
