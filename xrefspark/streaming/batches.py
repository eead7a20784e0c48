"""Running a stream to the end with exactly-once partial results.

Every micro-batch writes its partial result to a folder named by its batch id,
replacing that folder. The query's checkpoint records which batches are
committed; after a restart Spark replays an uncommitted batch with the same id
and the same rows, which overwrites its folder, so no row is lost or counted
twice. Final results merge the partials of all batches with ordinary
aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_files(tables_dir: str, name: str) -> str:
    """Path pattern of a table that is one Parquet file or a folder of part files.

    The stream source lists a plain path as a folder; a pattern also finds a single file.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, files: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files matching a path pattern, read as a stream with a declared schema.

    By default a batch takes all files that have arrived; ``files_per_batch`` bounds it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)


def run_to_end(
    stream: DataFrame,
    partials: dict[str, Callable[[DataFrame], DataFrame]],
    state_dir: str,
) -> None:
    """Process every available row, writing each partial per batch under ``state_dir/<name>``.

    ``partials`` maps a name to a function of one micro-batch. The query stops
    once all available input is processed (``availableNow``), and its progress
    lives in ``state_dir/_checkpoint``, so running again resumes from there.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if len(partials) > 1:
            batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, partial in partials.items():
                partial(batch).write.mode("overwrite").parquet(f"{state_dir}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_partials(spark: SparkSession, state_dir: str, name: str, schema: StructType) -> DataFrame:
    """All committed partials of one name (empty when no batch wrote any)."""
    try:
        return spark.read.schema(schema).parquet(f"{state_dir}/{name}").select(*schema.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
