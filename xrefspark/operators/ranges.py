"""Running values over ordered rows, without one task for all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring keys that one task compares.
KEYS_PER_RANGE = 1_000_000


def latest_before(rows: DataFrame, value: str, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the largest ``value`` among all rows with a smaller ``key`` and equal ``by`` columns.

    Keys are compared within ranges of KEYS_PER_RANGE; what the ranges before hold comes
    from a table with one row per range.
    """
    ranged = rows.withColumn("range", F.floor(F.col("key") / KEYS_PER_RANGE))
    ranges = ranged.groupBy(*by, "range").agg(F.max(value).alias("most"))
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*by, "range", F.max("most").over(before).alias("carried"))
    inside = Window.partitionBy(*by, "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(ranges, [*by, "range"])
        .withColumn(name, F.coalesce(F.max(value).over(inside), F.col("carried")))
        .drop("range", "carried")
    )
