"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends all rows of a key to one task. The registry has keys
(a placeholder object, a repeated feed spelling) that may hold a third of all
rows, so the joins on such keys are split: keys whose row count exceeds a
per-task budget are "hot", the few rows of the keyed side that belong to hot
keys are broadcast, and only the remaining ("cold") rows take the shuffle join.

The broadcast side holds at most ``total rows / budget`` keys, because each hot
key carries more than ``budget`` rows; that is the size bound. Where both sides
may repeat a key (a many-to-many join), :func:`salted_join` spreads each hot
key over several tasks instead. Adaptive query execution's skew-join handling
stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.xrefspark.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000_000


def hot_key_rows(spark: SparkSession) -> int:
    """Rows one key may hold before it is split out of a shuffle join."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def split_join(
    big: DataFrame,
    keyed: DataFrame,
    on: list[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``big`` to ``keyed`` (one row per key) with hot keys broadcast.

    ``weight`` is a column of ``keyed`` that bounds how many ``big`` rows carry
    the key (for instance the key's row count, computed by a partial
    aggregation). ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.

    The rows of ``big`` are tagged by a broadcast left join with the hot keys
    and then split on the tag. A left join (unlike an anti join) is not pushed
    below an aggregation, so when ``big`` is an aggregate, both branches reuse
    its one shuffle instead of recomputing it.
    """
    budget = hot_key_rows(big.sparkSession)
    hot = keyed.where(F.col(weight) > budget).withColumn("_hot", F.lit(True))
    tagged = big.join(F.broadcast(hot), on, "left")
    cold = tagged.where(F.col("_hot").isNull()).select(*big.columns)
    if how == "left_anti":
        # Every hot key exists in ``keyed``, so big rows carrying one never survive.
        return cold.join(keyed, on, "left_anti")
    hot_rows = tagged.where(F.col("_hot").isNotNull())
    if how == "left_semi":
        hot_part = hot_rows.select(*big.columns)
    else:
        hot_part = hot_rows.drop("_hot")
    cold_part = cold.join(keyed, on, how)
    return hot_part.unionByName(cold_part.select(*hot_part.columns))


def salted_join(left: DataFrame, right: DataFrame, on: str, left_spread: str, right_spread: str) -> DataFrame:
    """Inner join of two row sets that may both hold many rows of one key.

    A key with more pairs than the per-task budget is cut into a grid: its rows on each
    side are dealt over salts by ``left_spread`` and ``right_spread`` (columns that vary
    across a key's rows, such as a line number), and copied once per salt of the other
    side. Each cell of the grid is a join key of its own with at most about ``budget``
    pairs, and every pair is still produced exactly once. Such a key has over
    ``sqrt(budget)`` rows on one side, which bounds the broadcast table of them.
    """
    budget = hot_key_rows(left.sparkSession)
    n, m = (side.groupBy(on).agg(F.count(F.lit(1)).alias(c)) for side, c in ((left, "_n"), (right, "_m")))
    cells = F.col("_n").cast("double") * F.col("_m") / budget
    left_salts = F.least(F.ceil(cells), F.ceil(F.col("_n") / budget**0.5))
    hot = (
        n.join(m, on)
        .where(cells > 1)
        .select(on, left_salts.cast("int").alias("_lefts"), F.ceil(cells / left_salts).cast("int").alias("_rights"))
    )

    def salted(side: DataFrame, own: str, spread: str, other: str) -> DataFrame:
        salts = {c: F.coalesce(f"{c}s", F.lit(1)) for c in (own, other)}
        return side.join(F.broadcast(hot), on, "left").select(
            *side.columns,
            F.pmod(F.xxhash64(spread), salts[own]).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), salts[other] - 1)).alias(other),
        )

    return (
        salted(left, "_left", left_spread, "_right")
        .join(salted(right, "_right", right_spread, "_left"), [on, "_left", "_right"])
        .drop("_left", "_right")
    )
