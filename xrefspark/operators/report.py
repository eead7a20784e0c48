"""The fixed-width discrepancy report as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xrefspark.config import LoadConfig
from xrefspark.functions.text import ID_WIDTH, MESSAGE_WIDTH, pad_line
from xrefspark.operators.numbering import number_rows

LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def header_lines(config: LoadConfig) -> list[str]:
    """Title, timestamp, a blank line, the column heading and the rule."""
    return [
        " " * 26 + config.report_title,
        " " * 24 + f"({config.report_stamp})",
        "",
        f"{config.id_heading:<{ID_WIDTH}}  {config.message_heading:<{MESSAGE_WIDTH}}",
        "-" * ID_WIDTH + "  " + "-" * MESSAGE_WIDTH,
    ]


def render_report(spark: SparkSession, discrepancies: DataFrame, config: LoadConfig) -> DataFrame:
    """(line_no, line): header, one line per discrepancy by rule then ID, blank line, total.

    ``discrepancies`` may carry a ``tie`` column (see ``discrepancy_rows``) that
    orders equal lines among themselves, which keeps the range partitions even.

    The body is numbered without a single-partition sort (see
    :func:`number_rows`, which checkpoints it); the total counts the numbered
    body, so the discrepancies are computed once.
    """
    head = header_lines(config)
    header = spark.createDataFrame([(i + 1, line) for i, line in enumerate(head)], LINES)
    order = ["rule", "ext_id"] + (["tie"] if "tie" in discrepancies.columns else [])
    body = number_rows(
        discrepancies.select(*order, "message"),
        order,
        "line_no",
        start=len(head) + 1,
    )
    total = body.agg(F.count(F.lit(1)).alias("n"))
    body = body.select("line_no", pad_line("ext_id", "message").alias("line"))
    footer = total.select(
        F.explode(
            F.array(
                F.struct(
                    (F.col("n") + len(head) + 1).cast("bigint").alias("line_no"),
                    F.lit("").alias("line"),
                ),
                F.struct(
                    (F.col("n") + len(head) + 2).cast("bigint").alias("line_no"),
                    F.concat(F.lit("Number of discrepancies: "), F.col("n").cast("string")).alias("line"),
                ),
            )
        ).alias("l")
    ).select("l.line_no", "l.line")
    return header.unionByName(body).unionByName(footer)
