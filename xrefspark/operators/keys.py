"""New registry keys and rows."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrefspark.functions.ids import split_numeric, split_prefix
from xrefspark.operators.numbering import number_rows
from xrefspark.schemas import REGISTRY


def next_key(registry: DataFrame) -> DataFrame:
    """One row: the largest key in the whole registry plus one (NULL when empty)."""
    return registry.agg((F.max("accession_key") + 1).cast("bigint").alias("next_key"))


def next_key_value(registry: DataFrame) -> Column:
    """The next key as a scalar-subquery column, evaluated once per query."""
    return next_key(registry).scalar()


def assign_keys(accepted: DataFrame, start: Column | int) -> DataFrame:
    """Number accepted links from ``start`` in binary ID order, with no gaps.

    Spark compares strings by their UTF-8 bytes, which is code-point order, so
    '10' sorts before '9' and 'Z' before 'a'.
    """
    numbered = number_rows(accepted.select("ext_id", "object_key"), ["ext_id"], "accession_key", start)
    return numbered.select("accession_key", "ext_id", "object_key")


def split_accession(df: DataFrame, source: str = "acc_id") -> DataFrame:
    """Add prefix_part and numeric_part computed from an ID column."""
    return df.withColumn("prefix_part", split_prefix(source)).withColumn(
        "numeric_part", split_numeric(source)
    )


def build_accession_rows(
    keyed: DataFrame,
    namespace_key: int,
    object_type_key: int,
    user_key: int,
    load_date: datetime.date,
) -> DataFrame:
    """Full 13-column registry rows for keyed accepted links."""
    date = F.lit(load_date).cast("date")
    cols = {
        "accession_key": F.col("accession_key"),
        "acc_id": F.col("ext_id"),
        "prefix_part": split_prefix("ext_id"),
        "numeric_part": split_numeric("ext_id"),
        "namespace_key": F.lit(namespace_key),
        "object_key": F.col("object_key"),
        "object_type_key": F.lit(object_type_key),
        "is_private": F.lit(1),
        "is_preferred": F.lit(1),
        "created_by_key": F.lit(user_key),
        "modified_by_key": F.lit(user_key),
        "creation_date": date,
        "modification_date": date,
    }
    return keyed.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in REGISTRY.fields])
