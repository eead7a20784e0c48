"""Plain-text sources and sinks: ID lists, bulk files and reports.

A sink writes a directory whose part files, taken in name order, hold the lines
in order (a global sort range-partitions the rows, and each part file is named
by its partition); ``maxRecordsPerFile`` bounds every part file. Nothing is
quoted or escaped; lines are exactly the column's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrefspark.functions.text import bulk_line
from xrefspark.schemas import REGISTRY

MAX_LINES_PER_FILE = 1_000_000


class BadLineError(ValueError):
    """A value cannot be written as one line."""


def write_lines(
    df: DataFrame,
    line: Column | str,
    path: str,
    order_by: list[str],
    max_lines_per_file: int = MAX_LINES_PER_FILE,
    ordered_partitions: bool = False,
) -> None:
    """Write one text line per row in ``order_by`` order, replacing earlier output.

    With ``ordered_partitions`` the rows are already range-partitioned in
    ``order_by`` order (as :func:`number_rows` leaves them, or a union of such
    parts in order), so each partition only sorts itself and the global sort,
    with its sampling job and full shuffle, is skipped.
    """
    value = F.col(line) if isinstance(line, str) else line
    ordered = df.sortWithinPartitions(*order_by) if ordered_partitions else df.orderBy(*order_by)
    (
        ordered.select(value.alias("value"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_lines_per_file)
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of every line under ``path``; line_no counts from 1 across files.

    Only a line feed ends a line; a missing final line feed still ends the last
    line, and nothing else (tabs, carriage returns, spaces) is touched. Files are
    taken in name order. Files are read in splits like any text source, so a
    large file is read by many tasks. Each line's number is its position inside
    its split (lines of a split are read in order, so a running id minus the
    split's first id), plus the lines of all earlier splits, from a table of
    one row per split that is broadcast back.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    splits = lines.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    # One row per split: a single-task window over it is bounded by the split count.
    offsets = splits.select(
        "_file",
        "_start",
        "_first",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return lines.join(F.broadcast(offsets), ["_file", "_start"]).select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line"
    )


def check_single_line(df: DataFrame, column: str, separators: str = "\n\r") -> None:
    """Raise before anything is written if a value holds a line break (or another separator)."""
    bad = F.lit(False)
    for ch in separators:
        bad = bad | F.col(column).contains(ch)
    if df.where(bad).limit(1).count():
        raise BadLineError(f"a value of {column} holds a separator and cannot be written as one field")


def write_id_list(ids: DataFrame, path: str, order_by: list[str], ordered_partitions: bool = False) -> None:
    """Write ``ext_id`` one per line in order, replacing earlier output."""
    check_single_line(ids, "ext_id")
    write_lines(ids, "ext_id", path, order_by, ordered_partitions=ordered_partitions)


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, ext_id) of an ID list, every line kept as written (blank lines too)."""
    return read_lines(spark, path).select("line_no", F.col("line").alias("ext_id"))


def write_bulk_file(rows: DataFrame, path: str, ordered_partitions: bool = False) -> None:
    """Registry rows as 13 tab-separated fields per line, in key order, replacing earlier output.

    ``ordered_partitions`` as in :func:`write_lines`: true for rows keyed by
    :func:`assign_keys`, whose partitions already follow key order.
    """
    check_single_line(rows, "acc_id", "\t\n\r")
    write_lines(
        rows.select("accession_key", bulk_line().alias("line")), "line", path, ["accession_key"],
        ordered_partitions=ordered_partitions,
    )


def parse_bulk_lines(lines: DataFrame) -> DataFrame:
    """Registry rows from bulk-file lines, by field position.

    Every line must have exactly 13 fields and every field must parse (ANSI
    casts raise); an empty prefix stays '' and an empty number reads as NULL.
    Backslashes are literal.
    """
    fields = F.split(F.col("line"), "\t", -1)
    checked = lines.select(
        F.when(F.size(fields) == 13, fields)
        .otherwise(F.raise_error(F.concat(F.lit("bulk line without 13 fields: "), F.col("line"))))
        .alias("f")
    )

    def field(i: int) -> Column:
        return F.col("f")[i]

    def number(i: int, kind: str) -> Column:
        return F.when(field(i) == "", F.lit(None)).otherwise(field(i).cast(kind))

    out = {
        "accession_key": field(0).cast("bigint"),
        "acc_id": field(1),
        "prefix_part": field(2),
        "numeric_part": number(3, "bigint"),
        "namespace_key": field(4).cast("int"),
        "object_key": field(5).cast("bigint"),
        "object_type_key": field(6).cast("int"),
        "is_private": field(7).cast("int"),
        "is_preferred": field(8).cast("int"),
        "created_by_key": field(9).cast("int"),
        "modified_by_key": field(10).cast("int"),
        "creation_date": F.to_date(field(11), "yyyy-MM-dd"),
        "modification_date": F.to_date(field(12), "yyyy-MM-dd"),
    }
    return checked.select(*[out[f.name].cast(f.dataType).alias(f.name) for f in REGISTRY.fields])


def read_bulk_file(spark: SparkSession, path: str) -> DataFrame:
    """Parsed registry rows of a bulk file."""
    return parse_bulk_lines(read_lines(spark, path))


def bulk_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(accession_key, line) of a written bulk file, read back."""
    lines = read_lines(spark, path)
    return lines.select(
        F.split(F.col("line"), "\t", 2)[0].cast("bigint").alias("accession_key"), "line"
    )
