"""Entry points that write files: fetch, stage, reconcile, report and bulk file.

Each takes a SparkSession, the folder holding the input tables and, optionally,
an output folder; without one, a new folder under the session's checkpoint
folder is used. Writers replace earlier output at their destination. Returned
DataFrames are the written files read back, so they show exactly what a later
step will read.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.config import DEFAULT_CONFIG, SEARCH_CONFIG, LoadConfig
from xrefspark.operators import clusters as CL
from xrefspark.operators import feed_checks as FC
from xrefspark.operators import rules as R
from xrefspark.operators.keys import split_accession
from xrefspark.operators.numbering import number_rows
from xrefspark.operators.registry_checks import rows_to_set_aside
from xrefspark.operators.report import render_report as _render_report
from xrefspark.plans import load as LD
from xrefspark.plans.checks import ORPHAN_REFERENCES_SQL, SELECT_FEED_SQL, VALIDATE_FEED_SQL
from xrefspark.plans.context import FEED_SQL, LoadContext
from xrefspark.plans.reconciliation import (
    BUILD_ACCESSION_ROWS_SQL,
    DISCREPANCIES_SQL,
    LOAD_COUNTS_SQL,
    SPLIT_ACCESSION_SQL,
    new_rows,
)
from xrefspark.session import run_folder
from xrefspark.sources import text
from xrefspark.sources.registry import read_registry_table, write_registry_table
from xrefspark.sources import xml as X
from xrefspark.sources.tables import Tables

LOG = logging.getLogger(__name__)


class EmptyListError(RuntimeError):
    """No ID resulted; an empty list would stop the load, so nothing is written."""


def write_id_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the IDs of the saved responses as a plain list; return (line_no, line) read back."""
    out = out_dir or run_folder(spark, "id_list")
    ids = X.extract_xml_ids(Tables(spark, tables_dir).search_response).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        text.write_id_list(ids, out, ["doc_id", "pos"])
    finally:
        ids.unpersist()
    return text.read_lines(spark, out)


def fetch_feed_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the saved responses into the ID list the load reads; return (line_no, ext_id).

    Fails, writing nothing, on a malformed body or an empty Id (extraction
    raises during the checks), on an ID holding a line break, or when no ID
    results.
    """
    out = out_dir or run_folder(spark, "id_list")
    ids = X.extract_xml_ids(Tables(spark, tables_dir).search_response).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if ids.isEmpty():
            raise EmptyListError("the saved responses hold no ID")
        text.write_id_list(ids, out, ["doc_id", "pos"])
    finally:
        ids.unpersist()
    return text.read_id_list(spark, out)


def catalog_fetch_feed_ids(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, config: LoadConfig = SEARCH_CONFIG
) -> DataFrame:
    """Select the feed in the catalog and write it as the ID list; return (line_no, ext_id).

    A warning tells how many IDs the limit has left out.
    """
    out = out_dir or run_folder(spark, "id_list")
    chosen = FC.select_feed(Tables(spark, tables_dir).gene_catalog, config.organism, config.max_feed_ids)
    if chosen.isEmpty():
        raise EmptyListError("the catalog selection is empty")
    # A capped selection comes out of the range-partitioned numbering, already in ID order.
    text.write_id_list(chosen, out, ["ext_id"], ordered_partitions=config.max_feed_ids is not None)
    written = text.read_id_list(spark, out)
    if config.max_feed_ids is not None:
        left_out = FC.catalog_selection(Tables(spark, tables_dir).gene_catalog, config.organism).count() - written.count()
        if left_out:
            LOG.warning("%d IDs are left out by the limit of %d", left_out, config.max_feed_ids)
    return written


def catalog_fetch_pages(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    config: LoadConfig = DEFAULT_CONFIG,
    page_size: int = SEARCH_CONFIG.max_feed_ids,
) -> DataFrame:
    """Write the whole catalog selection as the ID list; return one row per page of ``page_size`` IDs.

    ``missed`` marks the pages that a single search would leave out.
    """
    out = out_dir or run_folder(spark, "id_list")
    numbered = number_rows(
        FC.catalog_selection(Tables(spark, tables_dir).gene_catalog, config.organism).select("ext_id"), ["ext_id"], "n"
    )
    if numbered.isEmpty():
        raise EmptyListError("the catalog selection is empty")
    text.write_id_list(numbered, out, ["n"], ordered_partitions=True)
    page = F.floor((F.col("n") - 1) / page_size) + 1
    return (
        numbered.groupBy(page.cast("bigint").alias("page"))
        .agg(F.count(F.lit(1)).alias("n_ids"), F.min("ext_id").alias("first_id"), F.max("ext_id").alias("last_id"))
        .withColumn("missed", F.col("page") > 1)
    )


def clean_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a registry without broken references and repeated links, its ID parts corrected.

    The rows it lacks are written beside it, unchanged, with the reason for each.
    """
    out = out_dir or run_folder(spark, "clean_registry")
    ctx = LoadContext(spark, tables_dir)
    rows_to_set_aside(ctx.registry, ctx.lookups).write.mode("overwrite").parquet(f"{out}/set_aside")
    gone = spark.read.parquet(f"{out}/set_aside").select("accession_key")
    kept = split_accession(ctx.registry.join(gone, "accession_key", "left_anti"))
    write_registry_table(kept, f"{out}/registry")
    return read_registry_table(spark, f"{out}/registry")


def propose_cleanup(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, config: LoadConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the fewest scope rows to remove so that IDs and objects are linked one to one.

    Returns (component, n_rows, n_removed) of each cluster that loses rows. The registry stays as it is.
    """
    out = out_dir or run_folder(spark, "surplus_links")
    judged = CL.surplus_links(LoadContext(spark, tables_dir, config).scope).checkpoint()
    judged.where("surplus").drop("surplus").write.mode("overwrite").parquet(out)
    return judged.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("surplus")).alias("n_removed")
    )


def stage_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the raw ID list: quarantine invalid lines, stop when none is valid."""
    work = out_dir or run_folder(spark, "stage")
    return LD.stage_feed(spark, Tables(spark, tables_dir).id_feed, work)


def render_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, config: LoadConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the discrepancy report as text; return its (line_no, line) read back."""
    out = out_dir or run_folder(spark, "report")
    ctx = LoadContext(spark, tables_dir, config)
    profile = ctx.profile.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = _render_report(spark, R.discrepancy_rows(ctx.feed.select("line_no", "ext_id"), profile), config)
        text.write_lines(report, "line", out, ["line_no"], ordered_partitions=True)
    finally:
        profile.unpersist()
    return text.read_lines(spark, out)


def write_bulk_file(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, config: LoadConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the new registry rows as a bulk file; return (accession_key, line) read back."""
    out = out_dir or run_folder(spark, "bulk")
    text.write_bulk_file(new_rows(LoadContext(spark, tables_dir, config)), out, ordered_partitions=True)
    return text.bulk_file_lines(spark, out)


def reconcile_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, config: LoadConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the report and the bulk file from feed and registry; return the run's counts.

    The registry is only read. The counts row is built from values the run
    already computed.
    """
    work = out_dir or run_folder(spark, "reconcile")
    ctx = LoadContext(spark, tables_dir, config)
    outcome = LD.reconcile(
        spark, ctx.feed.select("line_no", "ext_id"), ctx.registry, ctx.lookups, config,
        f"{work}/report", f"{work}/bulk",
    )
    return spark.createDataFrame(
        [(outcome.n_discrepancies, outcome.n_associations, outcome.next_key)],
        "n_discrepancies BIGINT, n_associations BIGINT, next_key BIGINT",
    )


def dry_run_load(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """The load's checks and counts, and whether a refresh would go ahead; writes nothing."""
    ctx = LoadContext(spark, tables_dir, config)
    return LD.dry_run(spark, ctx.tables.id_feed, ctx.registry, ctx.lookups, config)


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The lines a staging run set aside, with their reason."""
    return spark.read.parquet(f"{work_dir}/quarantine").select("line_no", "ext_id", "reason").orderBy(F.col("line_no"))


# Reference SQL stating what the written files hold, read back.

WRITE_BULK_FILE_SQL = f"""
WITH rows AS ({BUILD_ACCESSION_ROWS_SQL})
SELECT accession_key, concat_ws(chr(9), CAST(accession_key AS VARCHAR), acc_id, prefix_part,
       coalesce(CAST(numeric_part AS VARCHAR), ''), CAST(namespace_key AS VARCHAR),
       CAST(object_key AS VARCHAR), CAST(object_type_key AS VARCHAR), CAST(is_private AS VARCHAR),
       CAST(is_preferred AS VARCHAR), CAST(created_by_key AS VARCHAR),
       CAST(modified_by_key AS VARCHAR), CAST(creation_date AS VARCHAR),
       CAST(modification_date AS VARCHAR)) AS line
FROM rows
"""

RENDER_REPORT_SQL = f"""
WITH d AS ({DISCREPANCIES_SQL}),
body AS (SELECT 5 + row_number() OVER (ORDER BY rule, ext_id) AS line_no,
                rpad(ext_id, CAST(greatest(15, length(ext_id)) AS INTEGER), ' ') || '  ' || rpad(message, 75, ' ') AS line
         FROM d),
n AS (SELECT count(*) AS n FROM d)
SELECT 1 AS line_no, repeat(' ', 26) || 'GEO Discrepancy Report' AS line
UNION ALL SELECT 2, repeat(' ', 24) || '(2026-04-01 00:00:00)'
UNION ALL SELECT 3, ''
UNION ALL SELECT 4, rpad('EntrezGene ID', 15, ' ') || '  ' || rpad('Discrepancy', 75, ' ')
UNION ALL SELECT 5, repeat('-', 15) || '  ' || repeat('-', 75)
UNION ALL SELECT line_no, line FROM body
UNION ALL SELECT n + 6, '' FROM n
UNION ALL SELECT n + 7, 'Number of discrepancies: ' || CAST(n AS VARCHAR) FROM n
"""

STAGE_FEED_SQL = FEED_SQL

CATALOG_FETCH_FEED_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY ext_id) AS line_no, ext_id FROM ({SELECT_FEED_SQL})
"""

DRY_RUN_LOAD_SQL = f"""
WITH counts AS ({LOAD_COUNTS_SQL})
SELECT (SELECT count(*) FROM id_feed) AS n_lines,
       (SELECT count(*) FROM ({VALIDATE_FEED_SQL})) AS n_invalid,
       (SELECT count(*) FROM ({FEED_SQL})) AS n_feed,
       (SELECT n_discrepancies FROM counts) AS n_discrepancies,
       (SELECT n_associations FROM counts) AS n_associations,
       (SELECT max(accession_key) + 1 FROM accession) AS next_key,
       (SELECT count(*) FROM accession
        WHERE namespace_key = (SELECT namespace_key FROM logical_db WHERE name = 'GEO')) AS n_target_rows,
       (SELECT count(*) FROM ({FEED_SQL})) > 0 AND (SELECT n_associations FROM counts) > 0 AS would_refresh
"""

RECONCILE_RUN_SQL = f"""
WITH counts AS ({LOAD_COUNTS_SQL})
SELECT n_discrepancies, n_associations, (SELECT max(accession_key) + 1 FROM accession) AS next_key
FROM counts
"""

CATALOG_FETCH_PAGES_SQL = """
WITH chosen AS (SELECT ext_id, (row_number() OVER (ORDER BY ext_id) - 1) // 100000 + 1 AS page
                FROM gene_catalog WHERE organism = 'Mus musculus' AND has_profiles)
SELECT page, count(*) AS n_ids, min(ext_id) AS first_id, max(ext_id) AS last_id, page > 1 AS missed
FROM chosen GROUP BY page
"""

CLEAN_REGISTRY_SQL = f"""
WITH whole AS (SELECT * FROM accession WHERE accession_key NOT IN (SELECT accession_key FROM ({ORPHAN_REFERENCES_SQL}))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY acc_id, namespace_key, object_key, object_type_key
                                        ORDER BY accession_key) AS n FROM whole),
split AS ({SPLIT_ACCESSION_SQL})
SELECT r.accession_key, r.acc_id, s.prefix_part, s.numeric_part, namespace_key, object_key, object_type_key,
       is_private, is_preferred, created_by_key, modified_by_key, creation_date, modification_date
FROM ranked r JOIN split s ON s.accession_key = r.accession_key WHERE n = 1 OR r.acc_id IS NULL
"""
