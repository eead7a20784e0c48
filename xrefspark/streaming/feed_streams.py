"""Streaming jobs over the raw ID list.

The ID list table is read as a stream; the registry and lookups are read whole
and do not change during a run. Each micro-batch appends partial aggregates
(see :mod:`xrefspark.streaming.batches`); the final result merges them, so it
does not depend on arrival order or batch sizes, and late rows land in the
window of their own timestamp, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xrefspark.config import DEFAULT_CONFIG, LoadConfig
from xrefspark.operators import rules as R
from xrefspark.plans.context import FEED_SQL, LoadContext
from xrefspark.schemas import ID_FEED
from xrefspark.session import checkpoint_root, run_folder, shuffle_partitions
from xrefspark.sources.tables import staged_lines
from xrefspark.streaming.batches import read_partials, read_stream, run_to_end, table_files

SPELLING_COUNTS = T.StructType(
    [T.StructField("ext_id", T.StringType()), T.StructField("f", T.LongType())]
)
LINE_TIMES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("ext_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n", T.LongType()),
    ]
)


def _feed_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/id_feed.parquet"


def spelling_counts_partial(batch: DataFrame) -> DataFrame:
    """Valid rows per exact spelling within one micro-batch."""
    return R.spelling_counts(staged_lines(batch)).select("ext_id", F.col("f").cast("bigint"))


def line_times_partial(batch: DataFrame) -> DataFrame:
    """Rows per (line, spelling, fetch time) within one micro-batch; copies are counted."""
    return batch.groupBy("line_no", "ext_id", "fetched_at").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def stream_spelling_counts_from(spark: SparkSession, files: str, state_dir: str) -> DataFrame:
    """Feed rows per spelling over arriving ID list files; ``files`` is a path pattern.

    Running again with the same ``state_dir`` processes only files that arrived
    since, and the merged counts never include a file twice.
    """
    run_to_end(read_stream(spark, files, ID_FEED), {"spellings": spelling_counts_partial}, state_dir)
    partials = read_partials(spark, state_dir, "spellings", SPELLING_COUNTS)
    return partials.groupBy("ext_id").agg(F.sum("f").cast("bigint").alias("f"))


def stream_spelling_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Feed rows per spelling over the streamed ID list (f of the profile)."""
    state = state_dir or run_folder(spark, "stream_feed")
    return stream_spelling_counts_from(spark, table_files(tables_dir, "id_feed"), state)


def stream_id_profile(
    spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG, state_dir: str | None = None
) -> DataFrame:
    """The per-spelling profile, kept from a streamed ID list; equals the batch profile at the end."""
    ctx = LoadContext(spark, tables_dir, config)
    return R.profile_from_counts(stream_spelling_counts(spark, tables_dir, state_dir), ctx.scope)


def stream_discrepancy_counts(
    spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG, state_dir: str | None = None
) -> DataFrame:
    """Per-rule discrepancy counts over a streamed ID list."""
    return R.discrepancy_counts(stream_id_profile(spark, tables_dir, config, state_dir))


def _line_times(spark: SparkSession, tables_dir: str, state_dir: str | None, valid_only: bool) -> DataFrame:
    state = state_dir or run_folder(spark, "stream_lines")
    run_to_end(read_stream(spark, table_files(tables_dir, "id_feed"), ID_FEED), {"lines": line_times_partial}, state)
    lines = read_partials(spark, state, "lines", LINE_TIMES)
    return staged_lines(lines) if valid_only else lines


def stream_first_seen(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each valid spelling once, with its first line, that line's fetch time and its rows."""
    lines = _line_times(spark, tables_dir, state_dir, valid_only=True)
    first = lines.groupBy("ext_id").agg(
        F.min_by(F.struct("line_no", "fetched_at"), "line_no").alias("first"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return first.select(
        "ext_id",
        F.col("first.line_no").alias("first_line"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        "n_rows",
    )


def stream_hourly_lines(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lines, rows and distinct IDs per whole UTC hour of fetch time, late rows included."""
    lines = _line_times(spark, tables_dir, state_dir, valid_only=False)
    hour = F.window("fetched_at", "1 hour").start.alias("window_start")
    return lines.groupBy(hour).agg(
        F.count_distinct("line_no").alias("n_lines"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count_distinct("ext_id").alias("n_ids"),
    )


def stream_sliding_lines(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct lines per six-hour window, one window starting every whole hour."""
    lines = _line_times(spark, tables_dir, state_dir, valid_only=False)
    w = F.window("fetched_at", "6 hours", "1 hour")
    return lines.groupBy(w.alias("w")).agg(F.count_distinct("line_no").alias("n_lines")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_lines"
    )


def stream_late_lines(spark: SparkSession, tables_dir: str, tolerance_seconds: int = 3600) -> DataFrame:
    """Lines fetched more than an hour before the latest fetch time of all earlier lines.

    The mark of a line is a prefix maximum in line order. It is computed without
    a global window: lines are range-partitioned by number and checkpointed,
    each partition's largest fetch time is taken (a table of one row per
    partition), turned into a running maximum and broadcast back, and each
    partition finishes with a running maximum of its own.
    """
    checkpoint_root(spark)
    lines = (
        spark.read.schema(ID_FEED).parquet(_feed_path(tables_dir))
        .groupBy("line_no")
        .agg(F.min("ext_id").alias("ext_id"), F.min("fetched_at").alias("fetched_at"))
    )
    n = shuffle_partitions(spark)
    ranged = (
        lines.repartitionByRange(n, "line_no")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    part_max = ranged.groupBy("_part").agg(F.max("fetched_at").alias("_pmax"))
    before = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    local = Window.partitionBy("_part").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    marked = ranged.join(F.broadcast(before), "_part").withColumn(
        "mark", F.greatest(F.max("fetched_at").over(local), F.col("_carry"))
    )
    lag = F.unix_micros("mark") - F.unix_micros("fetched_at")
    return marked.where(lag > F.lit(tolerance_seconds * 1_000_000)).select(
        "line_no", "ext_id", "fetched_at", F.floor(lag / 1_000_000).cast("bigint").alias("lag_seconds")
    )


# Reference SQL for the final results, over the whole ID list table.

STREAM_FIRST_SEEN_SQL = f"""
WITH feed AS (SELECT * FROM id_feed WHERE ext_id IN (SELECT ext_id FROM ({FEED_SQL})))
SELECT ext_id, min(line_no) AS first_line, arg_min(fetched_at, line_no) AS first_fetched_at,
       count(*) AS n_rows
FROM feed GROUP BY ext_id
"""

STREAM_HOURLY_LINES_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, count(DISTINCT line_no) AS n_lines,
       count(*) AS n_rows, count(DISTINCT ext_id) AS n_ids
FROM id_feed GROUP BY 1
"""

STREAM_SLIDING_LINES_SQL = """
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, count(DISTINCT line_no) AS n_lines
FROM (SELECT line_no, date_trunc('hour', fetched_at) - to_hours(h) AS window_start
      FROM id_feed, range(6) r(h))
GROUP BY window_start
"""

STREAM_LATE_LINES_SQL = """
WITH lines AS (SELECT line_no, min(ext_id) AS ext_id, min(fetched_at) AS fetched_at
               FROM id_feed GROUP BY line_no),
marked AS (SELECT *, max(fetched_at) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING
                                              AND 1 PRECEDING) AS mark FROM lines)
SELECT line_no, ext_id, fetched_at,
       CAST(floor((epoch_us(mark) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM marked WHERE epoch_us(mark) - epoch_us(fetched_at) > 3600000000
"""
