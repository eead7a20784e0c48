"""A registry whose namespace refreshes are invisible to readers until complete.

Layout under a root folder:

- ``parts/<namespace_key>/<version>/``: the rows of one namespace as written by
  one version; never modified after they are written.
- ``manifest/version=<n>/``: one small file listing, per namespace, the part
  folder that version uses and its number of rows, with the load run that made the
  version and the time from which readers could see it.

A refresh writes the new rows of the target namespace to a new part folder,
then commits a new manifest that points the target namespace at it and every
other namespace at its existing folder. The manifest is one file, and a Spark
write only becomes visible when its job commits, so a reader that picks the
highest committed manifest sees either the old registry or the new one, never
a mix. Readers that started earlier keep reading the old folders, which are
left in place. Other namespaces are never rewritten.

Since no part is ever removed, :func:`version_history` and :func:`link_history` tell what
readers could see at any time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xrefspark.schemas import REGISTRY, REGISTRY_COLUMNS

MANIFEST = T.StructType(
    [
        T.StructField("namespace_key", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("visible_from", T.TimestampType()),
        T.StructField("version", T.LongType()),
    ]
)


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{root}/manifest")


def current_version(spark: SparkSession, root: str) -> int | None:
    return _manifest(spark, root).agg(F.max("version")).first()[0]


def current_parts(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(namespace_key, folder) of the latest committed version; one row per namespace."""
    version = current_version(spark, root)
    rows = _manifest(spark, root).where(F.col("version") == F.lit(version)).collect()
    return [(r["namespace_key"], r["path"]) for r in rows]


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The registry as of the latest committed version."""
    paths = [p for _, p in current_parts(spark, root)]
    return spark.read.schema(REGISTRY).parquet(*paths).select(*REGISTRY_COLUMNS)


def _commit_manifest(
    spark: SparkSession, root: str, version: int, parts: DataFrame, run_id: int | None = None, at: datetime | None = None
) -> None:
    """Make a version visible: ``parts`` has (namespace_key, path, n_rows)."""
    parts.select(
        "namespace_key",
        "path",
        "n_rows",
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(at).cast("timestamp").alias("visible_from"),
        F.lit(version).cast("bigint").alias("version"),
    ).coalesce(1).write.mode("append").partitionBy("version").parquet(f"{root}/manifest")


def create_snapshot(registry: DataFrame, root: str) -> None:
    """Write a registry as version 1: one part folder per namespace and a manifest."""
    # The folder column duplicates namespace_key so the data files keep the key itself.
    registry.select(*REGISTRY_COLUMNS).withColumn("part", F.col("namespace_key")).hint("rebalance", "part").write.mode(
        "errorifexists"
    ).partitionBy("part").parquet(f"{root}/parts/v1")
    parts = registry.groupBy("namespace_key").agg(F.count(F.lit(1)).alias("n_rows"))
    folder = F.concat(F.lit(f"{root}/parts/v1/part="), F.col("namespace_key").cast("string"))
    _commit_manifest(registry.sparkSession, root, 1, parts.withColumn("path", folder))


def replace_namespace_snapshot(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    namespace_key: int,
    run_id: int | None = None,
    visible_from: datetime | None = None,
) -> int:
    """Publish a new version in which ``namespace_key`` holds exactly ``rows``; returns it.

    ``run_id`` and ``visible_from`` (now, if not given) are kept for the history.
    """
    before = current_version(spark, root) or 0
    version = before + 1
    # A folder of its own for each attempt: one that stopped before its commit is in nobody's way.
    folder = f"{root}/parts/v{version}-{uuid.uuid4().hex}/part={namespace_key}"
    rows.where(F.col("namespace_key") == F.lit(namespace_key)).select(*REGISTRY_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(folder)
    kept = _manifest(spark, root).where((F.col("version") == before) & (F.col("namespace_key") != namespace_key))
    new = spark.read.schema(REGISTRY).parquet(folder).agg(F.count(F.lit(1)).alias("n_rows"))
    new = new.select(F.lit(namespace_key).alias("namespace_key"), F.lit(folder).alias("path"), "n_rows")
    parts = kept.select("namespace_key", "path", "n_rows").unionByName(new)
    _commit_manifest(spark, root, version, parts, run_id, visible_from or datetime.now(timezone.utc))
    return version


def _versions(manifest: DataFrame) -> DataFrame:
    """One row per version: when readers could see it. The first is open at its start, the last at its end."""
    each = manifest.groupBy("version").agg(F.max("visible_from").alias("visible_from"))
    return each.withColumn("visible_to", F.lead("visible_from").over(Window.orderBy("version")))


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version and namespace with rows in it: the run behind it, its rows, and when it was visible."""
    manifest = _manifest(spark, root)
    return manifest.where(F.col("n_rows") > 0).drop("visible_from").join(_versions(manifest), "version").select(
        "version", "namespace_key", "run_id", "n_rows", "visible_from", "visible_to", F.col("path").alias("part_folder")
    )


def link_history(spark: SparkSession, root: str, namespace_key: int) -> DataFrame:
    """When each link of a namespace was in force: one row per unbroken series of versions that hold it.

    A part is read once, however many versions use it. A link's list of parts is bounded by the
    number of versions.
    """
    manifest = _manifest(spark, root)
    parts = (
        manifest.where(F.col("namespace_key") == namespace_key)
        .groupBy("path")
        .agg(F.min("version").alias("first"), F.max("version").alias("last"))
    )
    paths = [r["path"] for r in parts.select("path").collect()]
    made_by = F.regexp_extract(F.col("_metadata.file_path"), r"/parts/v([0-9]+)[^/]*/part=[^/]*/[^/]*$", 1).cast("bigint")
    link = ["acc_id", "object_key", "object_type_key"]
    held = spark.read.schema(REGISTRY).parquet(*paths).select(*link, made_by.alias("first")).distinct()
    series = held.join(parts.drop("path"), "first").groupBy(*link).agg(F.collect_list(F.struct("first", "last")).alias("held"))

    def ends(own: str, other: str, step: int) -> Column:
        """Versions at which a series begins or ends: the link isn't held right beside them."""
        beside = F.transform("held", lambda h: h[other] + step)
        return F.array_sort(F.array_except(F.transform("held", lambda h: h[own]), beside))

    ranges = F.arrays_zip(ends("first", "last", 1).alias("first_version"), ends("last", "first", -1).alias("last_version"))
    versions = _versions(manifest)
    return (
        series.select(*link, F.inline(ranges))
        .join(versions.select(F.col("version").alias("first_version"), F.col("visible_from").alias("valid_from")), "first_version")
        .join(versions.select(F.col("version").alias("last_version"), F.col("visible_to").alias("valid_to")), "last_version")
        .select(*link, "first_version", "last_version", "valid_from", "valid_to")
    )
