"""Gap-free numbering of rows in a global order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the sort key, sorted within each partition and given a
per-partition index. The partitioning is checkpointed first, so the sampled
range boundaries (and with them every number) cannot move if a stage is
recomputed after an executor is lost. A table of one row per partition then
gives each partition its offset; it is tiny (bounded by the partition count)
and is broadcast back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xrefspark.session import checkpoint_root, shuffle_partitions


def number_rows(
    df: DataFrame,
    order_by: list[str],
    name: str,
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order_by`` ascending.

    Rows equal in ``order_by`` get consecutive numbers in an unspecified order,
    so the key should be unique unless ties are interchangeable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    # Range partitioning samples its whole input in a job of its own before the
    # shuffle reads it again; keeping the input for that span computes it once.
    keep = not df.is_cached
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if keep else df
    try:
        ranged = (
            source.repartitionByRange(n, *order_by)
            .sortWithinPartitions(*order_by)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        if keep:
            source.unpersist()
    sizes = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first")
    )
    # One row per partition: a single-task window over it is bounded by n.
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (start_col + F.col("_offset") + F.col("_row") - F.col("_first")).cast("bigint"),
    )
    return numbered.drop("_part", "_row", "_first", "_offset")


def first_rows(df: DataFrame, order_by: list[str], n: int, partitions: int | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, without gathering them in one task.

    Each partition sorts itself and keeps its own first ``n`` rows (no shuffle);
    only those candidates are range-partitioned and numbered (see
    :func:`number_rows`), and the first ``n`` numbers are kept. A single-task
    top-n would merge up to ``n`` rows from every partition in one task.
    """
    local = (
        df.sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id().cast("bigint"))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition << 33) + position in the partition.
    candidates = local.where(F.col("_row") - F.shiftleft(F.col("_part"), 33) < n).drop("_part", "_row")
    numbered = number_rows(candidates, order_by, "_rank", 1, partitions)
    return numbered.where(F.col("_rank") <= n).drop("_rank")
