"""Checks of the raw ID list, the staged feed and the catalog selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrefspark.functions.ids import fold, invalid_reason
from xrefspark.operators.numbering import first_rows


def validate_feed(id_feed: DataFrame) -> DataFrame:
    """Lines that cannot be staged ('empty', 'tab', 'line break'); each copy is listed."""
    return id_feed.select("line_no", "ext_id", invalid_reason("ext_id").alias("reason")).where(
        F.col("reason").isNotNull()
    )


def feed_case_twins(feed: DataFrame) -> DataFrame:
    """Folded IDs present in two or more exact spellings, with their spellings and lines."""
    per_spelling = feed.groupBy(fold("ext_id").alias("folded"), "ext_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    return (
        per_spelling.groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("ext_id")).alias("spellings"),
            F.sum("c").cast("bigint").alias("n_lines"),
        )
        .where(F.size("spellings") >= 2)
    )


def folded_counts(scope: DataFrame) -> DataFrame:
    """Scope rows per case-folded ID: (folded, n)."""
    return (
        scope.where(F.col("acc_id").isNotNull())
        .groupBy(fold("acc_id").alias("folded"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def padded_ids(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Spellings with leading or trailing spaces, and how many links the trimmed text would match."""
    trimmed = F.btrim(F.col("ext_id"), F.lit(" "))
    padded = (
        feed.select("ext_id")
        .where(
            (F.col("ext_id").startswith(" ") | F.col("ext_id").endswith(" ")) & (trimmed != "")
        )
        .distinct()
        .withColumn("trimmed", trimmed)
    )
    counts = folded_counts(scope)
    as_is = counts.select(F.col("folded").alias("f_as_is"), F.col("n").alias("x"))
    cut = counts.select(F.col("folded").alias("f_trimmed"), F.col("n").alias("x_trimmed"))
    return (
        padded.join(as_is, fold("ext_id") == F.col("f_as_is"), "left")
        .join(cut, fold("trimmed") == F.col("f_trimmed"), "left")
        .select(
            "ext_id",
            "trimmed",
            F.coalesce("x", F.lit(0)).cast("bigint").alias("x"),
            F.coalesce("x_trimmed", F.lit(0)).cast("bigint").alias("x_trimmed"),
        )
    )


def feed_duplicate_lines(id_feed: DataFrame) -> DataFrame:
    """Lines delivered more than once as identical rows."""
    return (
        id_feed.groupBy("line_no")
        .agg(
            F.min("ext_id").alias("ext_id"),
            F.min("fetched_at").alias("fetched_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
    )


def feed_spelling_repeats(feed: DataFrame) -> DataFrame:
    """Spellings on two or more distinct lines."""
    return (
        feed.groupBy("ext_id")
        .agg(
            F.count_distinct("line_no").alias("n_lines"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("n_lines") >= 2)
    )


def catalog_selection(catalog: DataFrame, organism: str) -> DataFrame:
    """Catalog genes of one organism (exact name) that have profiles."""
    return catalog.where(
        (F.col("organism") == F.lit(organism)) & (F.col("has_profiles") == F.lit(True))
    ).select("ext_id")


def select_feed(catalog: DataFrame, organism: str, max_rows: int | None) -> DataFrame:
    """The selection's first ``max_rows`` IDs in binary order (the job's own cap); all without a cap."""
    chosen = catalog_selection(catalog, organism)
    return first_rows(chosen, ["ext_id"], max_rows) if max_rows is not None else chosen


def feed_catalog_drift(feed: DataFrame, catalog: DataFrame, organism: str) -> DataFrame:
    """IDs in exactly one of the staged feed and the uncapped catalog selection."""
    fed = feed.select("ext_id").distinct().withColumn("_in_feed", F.lit(True))
    chosen = catalog_selection(catalog, organism).withColumn("_in_catalog", F.lit(True))
    both = fed.join(chosen, "ext_id", "full_outer")
    return both.where(F.col("_in_feed").isNull() | F.col("_in_catalog").isNull()).select(
        "ext_id",
        F.when(F.col("_in_catalog").isNull(), F.lit("feed_only")).otherwise(F.lit("catalog_only")).alias("side"),
    )


def unmatched_catalog_genes(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched spellings that the catalog knows exactly, with catalog facts and feed rows."""
    unmatched = profile.where(F.col("x") == 0).select("ext_id", "f")
    return unmatched.join(
        catalog.select("ext_id", "symbol", "organism", "has_profiles"), "ext_id", "inner"
    ).select("ext_id", "symbol", "organism", "has_profiles", "f")


def response_feed_diff(response_ids: DataFrame, feed: DataFrame) -> DataFrame:
    """Per exact ID text, rows on the response side and the feed side, where they differ."""
    resp = response_ids.groupBy("ext_id").agg(F.count(F.lit(1)).alias("n_response"))
    fed = feed.groupBy("ext_id").agg(F.count(F.lit(1)).alias("n_feed"))
    both = resp.join(fed, "ext_id", "full_outer").select(
        "ext_id",
        F.coalesce("n_response", F.lit(0)).cast("bigint").alias("n_response"),
        F.coalesce("n_feed", F.lit(0)).cast("bigint").alias("n_feed"),
    )
    return both.where(F.col("n_response") != F.col("n_feed"))
