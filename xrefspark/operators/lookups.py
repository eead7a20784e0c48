"""Checked resolution of configured names to lookup keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xrefspark.config import LoadConfig

# Role -> (lookup table, key column, config field holding the wanted name).
ROLES = {
    "source namespace": ("logical_db", "namespace_key", "source_namespace"),
    "target namespace": ("logical_db", "namespace_key", "target_namespace"),
    "object type": ("object_type", "object_type_key", "object_type"),
    "load user": ("load_user", "user_key", "load_user"),
}
NOT_ONE_ROW = "lookup name must be on exactly one row"
LOOKUP_KEYS = {"logical_db": "namespace_key", "object_type": "object_type_key", "load_user": "user_key"}


class NameResolutionError(ValueError):
    """A configured name is missing from its lookup or sits on several rows."""


@dataclass(frozen=True)
class ResolvedKeys:
    source_namespace: int | None = None
    target_namespace: int | None = None
    object_type: int | None = None
    load_user: int | None = None


def _lookup_rows(lookups: dict[str, DataFrame], table: str) -> DataFrame:
    key = LOOKUP_KEYS[table]
    return lookups[table].select(F.col("name"), F.col(key).cast("int").alias("key"))


def resolve_keys(
    spark: SparkSession,
    lookups: dict[str, DataFrame],
    config: LoadConfig,
    roles: list[str] | None = None,
) -> DataFrame:
    """(role, name, key) per role; evaluating ``key`` fails unless the name is on one row.

    The wanted names are left-joined to their lookup by exact name, so a missing
    name still yields its row (with zero matches) and the check can fire.
    """
    roles = roles or list(ROLES)
    wanted = spark.createDataFrame(
        [(r, ROLES[r][0], getattr(config, ROLES[r][2])) for r in roles],
        T.StructType(
            [
                T.StructField("role", T.StringType()),
                T.StructField("lookup", T.StringType()),
                T.StructField("name", T.StringType()),
            ]
        ),
    )
    candidates = None
    for table in sorted({ROLES[r][0] for r in roles}):
        rows = _lookup_rows(lookups, table).withColumn("lookup", F.lit(table))
        candidates = rows if candidates is None else candidates.unionByName(rows)
    # Lookup tables are fixed and small (tens of rows); broadcasting them is bounded.
    matched = wanted.join(F.broadcast(candidates), ["lookup", "name"], "left")
    counted = matched.groupBy("role", "name").agg(
        F.count("key").alias("n"), F.min("key").alias("min_key")
    )
    return counted.select(
        "role",
        "name",
        F.when(F.col("n") == 1, F.col("min_key"))
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit(NOT_ONE_ROW + ": "),
                    F.col("role"),
                    F.lit(" '"),
                    F.col("name"),
                    F.lit("' is on "),
                    F.col("n").cast("string"),
                )
            )
        )
        .cast("int")
        .alias("key"),
    )


def resolve_config(
    spark: SparkSession,
    lookups: dict[str, DataFrame],
    config: LoadConfig,
    roles: list[str] | None = None,
) -> ResolvedKeys:
    """Resolve names to keys now, so later filters carry literal keys.

    Literal keys fold into the plans and are pushed into the Parquet scans. The
    lookups are tiny, so this is one small job; it raises when a name is not on
    exactly one row.
    """
    roles = roles or list(ROLES)
    try:
        rows = resolve_keys(spark, lookups, config, roles).collect()
    except Exception as exc:  # the check's raise_error surfaces as a JVM error
        if NOT_ONE_ROW not in str(exc):
            raise
        message = next(line for line in str(exc).splitlines() if NOT_ONE_ROW in line)
        raise NameResolutionError(message.strip()) from exc
    by_role = {r["role"]: r["key"] for r in rows}
    return ResolvedKeys(**{ROLES[r][2]: by_role[r] for r in roles})


def lookup_name_conflicts(lookups: dict[str, DataFrame]) -> DataFrame:
    """Names on two or more rows of their lookup, which no load can resolve."""
    parts = [
        _lookup_rows(lookups, table).withColumn("lookup", F.lit(table))
        for table in ("logical_db", "object_type", "load_user")
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        rows.where(F.col("name").isNotNull())
        .groupBy("lookup", "name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("key").cast("int").alias("min_key"))
        .where(F.col("n_rows") >= 2)
    )
