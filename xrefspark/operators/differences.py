"""Differences between two copies of the registry.

Rows are summed up in buckets of neighbouring keys first. Only buckets whose sums differ
are compared row by row, so copies that are nearly equal shuffle little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrefspark.schemas import REGISTRY_COLUMNS
from xrefspark.session import checkpoint_root

KEYS_PER_BUCKET = 1_000
COMPARED = [c for c in REGISTRY_COLUMNS if c != "accession_key"]


def differing_rows(current: DataFrame, copy: DataFrame) -> DataFrame:
    """One row per ``accession_key`` that differs: (accession_key, change, differing, namespaces).

    ``change`` is what has to be done to ``copy``: 'added', 'removed' or 'changed'. ``differing``
    names the columns of a changed row, ``namespaces`` where the row is and was.
    """
    checkpoint_root(current.sparkSession)
    bucket = F.floor(F.col("accession_key") / KEYS_PER_BUCKET).alias("bucket")
    # A NULL adds nothing to a hash, so where the NULLs are is hashed too.
    row = F.xxhash64("accession_key", *COMPARED, *[F.isnull(c) for c in COMPARED]).cast("decimal(38,0)")

    def sums(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(bucket).agg(F.sum(row).alias(name))

    unequal = (
        sums(current, "a").join(sums(copy, "b"), "bucket", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("bucket")
    ).checkpoint()

    def rows_of(rows: DataFrame, name: str) -> DataFrame:
        some = rows.select("*", bucket).join(unequal, "bucket", "left_semi")
        return some.select("accession_key", F.struct(*COMPARED).alias(name))

    def differs(column: str) -> Column:
        return F.when(~F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}")), F.lit(column))

    both = rows_of(current, "new").join(rows_of(copy, "old"), "accession_key", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        both.select(
            "accession_key",
            change.alias("change"),
            F.when(change == "changed", F.array_compact(F.array(*map(differs, COMPARED)))).alias("differing"),
            F.array_compact(F.array("new.namespace_key", "old.namespace_key")).alias("namespaces"),
        )
        .where(F.col("differing").isNull() | (F.size("differing") > 0))
    )
