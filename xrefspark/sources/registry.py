"""The registry as a Parquet table partitioned by namespace.

Partitioning by ``namespace_key`` makes the refresh a one-partition overwrite
(Spark's dynamic partition overwrite replaces exactly the partitions present in
the written rows) and lets scans of one namespace prune every other partition.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.schemas import REGISTRY, REGISTRY_COLUMNS

LOG = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """A refresh could not complete and left the registry as it was, or failed verification."""


def read_registry_table(spark: SparkSession, path: str) -> DataFrame:
    """The registry table with its declared schema and column order."""
    return spark.read.schema(REGISTRY).parquet(path).select(*REGISTRY_COLUMNS)


def write_registry_table(rows: DataFrame, path: str) -> None:
    """Create a registry table at a new location.

    Rebalancing by namespace first keeps each task from writing a file per namespace;
    large namespaces are still split over several tasks.
    """
    rows.select(*REGISTRY_COLUMNS).hint("rebalance", "namespace_key").write.mode("errorifexists").partitionBy("namespace_key").parquet(path)


def overwrite_namespaces(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the namespaces present in ``rows``; others stay untouched.

    ``rows`` must not be empty: a dynamic overwrite with no rows keeps the old
    partition, so callers gate on emptiness first.
    """
    (
        rows.select(*REGISTRY_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("namespace_key")
        .parquet(path)
    )


def append_rows(rows: DataFrame, path: str) -> None:
    """Append registry rows to their namespace partitions."""
    rows.select(*REGISTRY_COLUMNS).write.mode("append").partitionBy("namespace_key").parquet(path)


def namespace_rows(spark: SparkSession, path: str, namespace_key: int) -> DataFrame:
    """Rows of one namespace; the filter prunes every other partition."""
    return read_registry_table(spark, path).where(F.col("namespace_key") == F.lit(namespace_key))


def empty_namespace(spark: SparkSession, path: str, namespace_key: int) -> None:
    """Leave a namespace without rows: its partition is overwritten by none."""
    none = read_registry_table(spark, path).where(F.lit(False)).drop("namespace_key")
    none.write.mode("overwrite").parquet(f"{path}/namespace_key={namespace_key}")


def replace_or_restore(
    spark: SparkSession,
    path: str,
    namespace_key: int,
    rows: DataFrame,
    old_path: str,
    first_write: Callable[[], None] | None = None,
) -> None:
    """Give a namespace exactly ``rows``, or leave it exactly as it was and fail.

    ``old_path`` holds a copy of its present rows, and ``rows`` don't come from the registry
    table itself. An overwrite deletes the old partition before the new one takes its place,
    so a failure in between would lose it. The write is then tried once more, and if that
    fails too, the old rows are put back. ``first_write`` may reach the same result by
    writing less than all rows.
    """
    expected = rows.count()
    failure: Exception | None = None
    for write in (first_write or (lambda: overwrite_namespaces(rows, path)), lambda: overwrite_namespaces(rows, path)):
        try:
            write()
            spark.catalog.refreshByPath(path)
            loaded = namespace_rows(spark, path, namespace_key).count()
            if loaded == expected:
                return
            raise RefreshError(f"namespace {namespace_key} holds {loaded} rows after the refresh, expected {expected}")
        except Exception as exc:
            LOG.warning("writing namespace %s failed: %s", namespace_key, exc)
            failure = exc
    old = read_registry_table(spark, old_path)
    if old.isEmpty():
        empty_namespace(spark, path, namespace_key)
    else:
        overwrite_namespaces(old, path)
    spark.catalog.refreshByPath(path)
    raise RefreshError("the refresh failed twice; the old target rows were put back") from failure
