"""Streaming jobs over saved search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xrefspark.schemas import RESPONSES
from xrefspark.session import checkpoint_root, run_folder, shuffle_partitions
from xrefspark.sources import xml as X
from xrefspark.streaming.batches import read_partials, read_stream, run_to_end, table_files

RESPONSE_IDS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ext_id", T.StringType()),
    ]
)
BAD_RESPONSES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("problem", T.StringType()),
    ]
)
FETCHES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)


def stream_response_ids(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """IDs of responses as they are saved; bad responses are set aside with their problem.

    Each micro-batch writes the bad responses (under ``bad``) and the IDs of the
    good ones (under ``ids``); a bad body never stops the stream.
    """
    state = state_dir or run_folder(spark, "stream_responses")
    stream = read_stream(spark, table_files(tables_dir, "search_response"), RESPONSES)
    run_to_end(stream, {"bad": X.validate_responses, "ids": X.good_ids}, state)
    return read_partials(spark, state, "ids", RESPONSE_IDS)


def set_aside_responses(spark: SparkSession, state_dir: str) -> DataFrame:
    """The responses a streaming run set aside, with their problem."""
    return read_partials(spark, state_dir, "bad", BAD_RESPONSES)


def fetch_sessions(fetches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of fetches separated by quiet gaps of more than ``gap_minutes``.

    Gaps are found without a global window: fetches are range-partitioned by
    time and checkpointed; each partition's last fetch time is carried to the
    next partition (a table of one row per partition, broadcast back), so every
    fetch can compare itself with its predecessor. Session numbers are the
    running count of session starts, again from per-partition counts and
    offsets. The final grouping by session is a partial aggregation, so one
    long session does not load one task.
    """
    spark = fetches.sparkSession
    checkpoint_root(spark)
    gap = gap_minutes * 60 * 1_000_000
    n = shuffle_partitions(spark)
    ranged = (
        fetches.select("doc_id", "fetched_at", "http_status")
        .repartitionByRange(n, "fetched_at", "doc_id")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part").agg(F.max("fetched_at").alias("_last"))
    carry = per_part.select(
        "_part",
        F.max("_last").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    order = Window.partitionBy("_part").orderBy("fetched_at", "doc_id")
    prev = F.coalesce(F.lag("fetched_at").over(order), F.col("_carry"))
    flagged = ranged.join(F.broadcast(carry), "_part").withColumn(
        "_start",
        (prev.isNull() | ((F.unix_micros("fetched_at") - F.unix_micros(prev)) > gap)).cast("int"),
    ).withColumn(
        "_local", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).checkpoint(eager=True)
    starts = flagged.groupBy("_part").agg(F.sum("_start").alias("_n"))
    offsets = starts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = flagged.join(F.broadcast(offsets), "_part").withColumn(
        "session", F.col("_offset") + F.col("_local")
    )
    return numbered.groupBy("session").agg(
        F.min("fetched_at").alias("session_start"),
        (F.max("fetched_at") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("http_status") != 200, True)).alias("n_failed"),
    ).select("session_start", "session_end", "n_responses", "n_failed")


def stream_fetch_sessions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Fetch sessions over all saved responses, read as a stream; late rows by their own time."""
    state = state_dir or run_folder(spark, "stream_sessions")
    stream = read_stream(spark, table_files(tables_dir, "search_response"), RESPONSES)
    run_to_end(stream, {"fetches": lambda b: b.select("doc_id", "fetched_at", "http_status")}, state)
    return fetch_sessions(read_partials(spark, state, "fetches", FETCHES))
