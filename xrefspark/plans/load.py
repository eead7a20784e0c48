"""The load: stage the feed, reconcile, report, and refresh the target namespace.

Flow (each arrow a Spark job or a lazy plan):

    raw ID lines -> quarantine + staged feed          (gate 1: empty feed stops)
    lookups -> four keys (fail unless each name is on one row)
    feed, registry -> profile -> discrepancies -> report file
                              -> accepted -> keys -> rows -> bulk file -> staged rows
    staged rows                                        (gate 2: no rows stops)
    staged rows -> overwrite of the target partition -> verified registry

The next key is read once, before anything is deleted, and the new rows are
written to the bulk file and read back before the registry is touched, so a
recomputation can never produce different keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.config import DEFAULT_CONFIG, LoadConfig
from xrefspark.operators import keys as K
from xrefspark.operators import rules as R
from xrefspark.operators.differences import differing_rows
from xrefspark.operators.feed_checks import validate_feed
from xrefspark.operators.lookups import ResolvedKeys, resolve_config
from xrefspark.operators.numbering import number_rows
from xrefspark.operators.report import render_report
from xrefspark.sources import registry as reg
from xrefspark.sources import snapshots
from xrefspark.sources import text
from xrefspark.functions.ids import is_valid_feed_id
from xrefspark.sources.tables import staged_lines


class FeedEmptyError(RuntimeError):
    """First gate: no valid feed line remains, so nothing is loaded."""


class NoNewRowsError(RuntimeError):
    """Second gate: no link was accepted, so the registry stays as it is."""


@dataclass
class RunOutcome:
    n_discrepancies: int
    n_associations: int
    next_key: int | None
    report_path: str
    bulk_path: str
    staged_rows: DataFrame
    keys: ResolvedKeys


def stage_feed(spark: SparkSession, id_lines: DataFrame, work_dir: str) -> DataFrame:
    """Quarantine invalid lines, stop on an empty feed, write the staged feed and read it back."""
    lines = id_lines.select("line_no", "ext_id")
    validate_feed(lines).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    valid = staged_lines(lines)
    if valid.isEmpty():
        raise FeedEmptyError("no valid ID line to stage; the feed is empty")
    valid.write.mode("overwrite").parquet(f"{work_dir}/feed")
    return spark.read.schema("line_no BIGINT, ext_id STRING").parquet(f"{work_dir}/feed")


def read_next_key(registry: DataFrame) -> int | None:
    """The next key as a value, read before any change to the registry."""
    return K.next_key(registry.select("accession_key")).first()["next_key"]


def reconcile(
    spark: SparkSession,
    feed: DataFrame,
    registry: DataFrame,
    lookups: dict[str, DataFrame],
    config: LoadConfig,
    report_path: str,
    bulk_path: str,
) -> RunOutcome:
    """Write the report and the bulk file; return counts and the staged rows.

    The registry is only read. With no accepted link the report is still
    written and the bulk file is empty.
    """
    keys = resolve_config(spark, lookups, config)
    scope = R.scope_xref(registry, keys.source_namespace, keys.object_type)
    profile = R.profile_ids(feed.select("ext_id"), scope).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = render_report(spark, R.discrepancy_rows(feed.select("line_no", "ext_id"), profile), config)
        text.write_lines(report, "line", report_path, ["line_no"], ordered_partitions=True)
        start = read_next_key(registry)
        keyed = K.assign_keys(
            R.exclude_flagged(profile), F.lit(start).cast("bigint")
        )
        rows = K.build_accession_rows(
            keyed, keys.target_namespace, keys.object_type, keys.load_user, config.load_date
        )
        text.write_bulk_file(rows, bulk_path, ordered_partitions=True)
        counts = R.load_counts(profile).first()
    finally:
        profile.unpersist()
    return RunOutcome(
        n_discrepancies=counts["n_discrepancies"],
        n_associations=counts["n_associations"],
        next_key=start,
        report_path=report_path,
        bulk_path=bulk_path,
        staged_rows=text.read_bulk_file(spark, bulk_path),
        keys=keys,
    )


def publish(spark: SparkSession, registry_path: str, outcome: RunOutcome, backup_path: str) -> None:
    """Second gate, then replace the target namespace with the staged rows and verify it.

    The old rows are copied to ``backup_path`` first, so a write that fails can neither lose
    them nor leave part of the new ones (see :func:`xrefspark.sources.registry.replace_or_restore`).
    """
    if outcome.n_associations == 0:
        raise NoNewRowsError("no link was accepted; the registry is unchanged")
    target = outcome.keys.target_namespace
    reg.namespace_rows(spark, registry_path, target).write.mode("overwrite").parquet(backup_path)
    reg.replace_or_restore(spark, registry_path, target, outcome.staged_rows, backup_path)


def full_load(
    spark: SparkSession,
    registry_path: str,
    id_lines: DataFrame,
    lookups: dict[str, DataFrame],
    work_dir: str,
    config: LoadConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The whole load against a registry table; returns the registry after the run.

    Raises :class:`FeedEmptyError` or :class:`NoNewRowsError` at the gates (the
    registry is then unchanged; the report exists after the second).
    Discrepancies never fail the run.
    """
    feed = stage_feed(spark, id_lines, work_dir)
    registry = reg.read_registry_table(spark, registry_path)
    outcome = reconcile(
        spark, feed, registry, lookups, config, f"{work_dir}/report", f"{work_dir}/bulk"
    )
    publish(spark, registry_path, outcome, f"{work_dir}/old_target")
    return reg.read_registry_table(spark, registry_path)


def replace_namespace(
    spark: SparkSession,
    registry_path: str,
    id_lines: DataFrame,
    lookups: dict[str, DataFrame],
    work_dir: str,
    config: LoadConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Full refresh of the target namespace; the registry is unchanged when there is nothing to load."""
    try:
        full_load(spark, registry_path, id_lines, lookups, work_dir, config)
    except (FeedEmptyError, NoNewRowsError):
        pass
    return reg.read_registry_table(spark, registry_path)


def resume_refresh(
    spark: SparkSession, registry_path: str, bulk_path: str, target_namespace: int
) -> DataFrame:
    """Load staged rows that a stopped run wrote but never loaded, keeping their keys.

    The target partition is replaced by exactly the staged rows, so resuming a
    second time changes nothing. A missing or empty staged file fails the job
    and leaves the registry as it is.
    """
    try:
        staged = text.read_bulk_file(spark, bulk_path)
    except AnalysisException as exc:
        raise reg.RefreshError(f"no staged rows at {bulk_path}") from exc
    n_staged = staged.count()
    if n_staged == 0:
        raise reg.RefreshError(f"the staged file at {bulk_path} is empty")
    other = staged.where(F.col("namespace_key") != F.lit(target_namespace)).limit(1).count()
    if other:
        raise reg.RefreshError("staged rows belong to another namespace")
    current = reg.namespace_rows(spark, registry_path, target_namespace).select("accession_key")
    missing = staged.select("accession_key").join(current, "accession_key", "left_anti").limit(1).count()
    if missing or current.count() != n_staged:
        reg.overwrite_namespaces(staged, registry_path)
        spark.catalog.refreshByPath(registry_path)
    loaded = reg.namespace_rows(spark, registry_path, target_namespace).count()
    if loaded != n_staged:
        raise reg.RefreshError(f"target namespace holds {loaded} rows, expected {n_staged}")
    return reg.read_registry_table(spark, registry_path)


def roll_back_target(
    spark: SparkSession,
    registry_path: str,
    load_runs: DataFrame,
    run_lines: DataFrame,
    lookups: dict[str, DataFrame],
    work_dir: str,
    config: LoadConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Undo a bad refresh: give the target namespace the links that the last complete run loaded.

    The links come from that run's bulk lines and get new keys, since other loads may
    have used the old ones. They are staged first, and the present target rows are
    copied, so a failed write puts those back. Without a complete run that loaded
    anything the job fails and changes nothing. Returns the registry afterwards.
    """
    keys = resolve_config(spark, lookups, config, ["target namespace", "object type", "load user"])
    links = run_lines.where(
        (F.col("kind") == "bulk") & F.col("accession_key").isNotNull() & F.col("object_key").isNotNull()
    )
    complete = load_runs.where(F.col("ended_at").isNotNull()).join(links.select("run_id").distinct(), "run_id")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("started_at") / 86_400).cast("int"))
    run = complete.select("run_id", day.alias("day")).orderBy(F.desc("run_id"), "day").first()
    if run is None:
        raise reg.RefreshError("no complete run has loaded a link; the registry is unchanged")
    keyed = number_rows(
        links.where(F.col("run_id") == run["run_id"]).select("ext_id", "line_id", "object_key"),
        ["ext_id", "line_id"],
        "accession_key",
        read_next_key(reg.read_registry_table(spark, registry_path)),
    )
    rows = K.build_accession_rows(keyed, keys.target_namespace, keys.object_type, keys.load_user, run["day"])
    rows.write.parquet(f"{work_dir}/restored_target")
    staged = reg.read_registry_table(spark, f"{work_dir}/restored_target")
    present = f"{work_dir}/replaced_target"
    reg.namespace_rows(spark, registry_path, keys.target_namespace).write.parquet(present)
    reg.replace_or_restore(spark, registry_path, keys.target_namespace, staged, present)
    return reg.read_registry_table(spark, registry_path)


def upsert_target_links(
    spark: SparkSession,
    registry_path: str,
    id_lines: DataFrame,
    lookups: dict[str, DataFrame],
    work_dir: str,
    config: LoadConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge the accepted links into the target namespace, keeping unchanged rows and their keys.

    An accepted link equal to an old target row (same ID text, object and the
    configured object type) keeps the old row with the smallest key; other
    accepted links get new keys from the next key in ID order; the remaining old
    rows go. With no accepted link the target namespace is left as it is. When
    no old row goes, only the new rows are written (appended); otherwise the
    target partition is rewritten, as plain Parquet cannot delete rows.

    The accepted links, the old rows and the new ones are stored first. So a failed write
    is repeated in the same call with the same keys, and if it fails again, the old rows
    are put back. Returns the target namespace after the merge.
    """
    keys = resolve_config(spark, lookups, config)
    target = keys.target_namespace
    registry = reg.read_registry_table(spark, registry_path)
    feed = staged_lines(id_lines.select("line_no", "ext_id"))
    scope = R.scope_xref(registry, keys.source_namespace, keys.object_type)
    R.exclude_flagged(R.profile_ids(feed.select("ext_id"), scope)).write.mode("overwrite").parquet(f"{work_dir}/accepted")
    accepted = spark.read.schema("ext_id STRING, object_key BIGINT").parquet(f"{work_dir}/accepted")
    if accepted.isEmpty():
        return reg.namespace_rows(spark, registry_path, target)
    reg.namespace_rows(spark, registry_path, target).write.mode("overwrite").parquet(f"{work_dir}/old_target")
    old = reg.read_registry_table(spark, f"{work_dir}/old_target")
    oldest = (
        old.where(F.col("object_type_key") == F.lit(keys.object_type))
        .groupBy(F.col("acc_id").alias("ext_id"), "object_key")
        .agg(F.min("accession_key").alias("accession_key"))
    )
    matched = accepted.join(oldest, ["ext_id", "object_key"], "left")
    K.build_accession_rows(
        K.assign_keys(
            matched.where(F.col("accession_key").isNull()).drop("accession_key"),
            F.lit(read_next_key(registry)).cast("bigint"),
        ),
        target,
        keys.object_type,
        keys.load_user,
        config.load_date,
    ).write.mode("overwrite").parquet(f"{work_dir}/added_target")
    added = reg.read_registry_table(spark, f"{work_dir}/added_target")
    kept = old.join(matched.select("accession_key"), "accession_key", "left_semi").select(*old.columns)
    nothing_goes = kept.count() == old.count()
    if nothing_goes and added.isEmpty():
        return reg.namespace_rows(spark, registry_path, target)
    append = (lambda: reg.append_rows(added, registry_path)) if nothing_goes else None
    reg.replace_or_restore(spark, registry_path, target, kept.unionByName(added), f"{work_dir}/old_target", append)
    return reg.namespace_rows(spark, registry_path, target)


def sync_registry_copy(spark: SparkSession, current: DataFrame, copy_path: str, work_dir: str) -> DataFrame:
    """Give the registry table at ``copy_path`` the rows of ``current``; returns what differed.

    Only namespaces with a difference are written. The differences are stored first, and
    a run that fails can be repeated, since ``current`` isn't touched.
    """
    differing_rows(current, reg.read_registry_table(spark, copy_path)).write.parquet(f"{work_dir}/differences")
    found = spark.read.parquet(f"{work_dir}/differences")
    affected = found.select(F.explode("namespaces").alias("namespace_key")).distinct()
    rows = current.join(F.broadcast(affected), "namespace_key", "left_semi").select(*current.columns)
    # As when a table is created: few files per namespace, and no task with a whole large one.
    reg.overwrite_namespaces(rows.hint("rebalance", "namespace_key"), copy_path)
    for gone in affected.join(rows.select("namespace_key").distinct(), "namespace_key", "left_anti").collect():
        reg.empty_namespace(spark, copy_path, gone["namespace_key"])
    spark.catalog.refreshByPath(copy_path)
    return found.drop("namespaces")


def dry_run(
    spark: SparkSession,
    id_lines: DataFrame,
    registry: DataFrame,
    lookups: dict[str, DataFrame],
    config: LoadConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row of the load's checks and counts; writes nothing.

    Each input is read once: one aggregation over the ID list (lines, invalid
    and valid lines), one over the profile (report entries and accepted links)
    and one over the registry (next key and target rows). Each yields a struct
    used as a scalar subquery, so no one-row tables are joined.
    """
    keys = resolve_config(spark, lookups, config)
    lines = id_lines.select("line_no", "ext_id")
    valid = is_valid_feed_id("ext_id")
    feed_counts = lines.select(
        F.struct(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(~valid, True)).alias("n_invalid"),
            F.count(F.when(valid, True)).alias("n_feed"),
        )
    ).scalar()
    scope = R.scope_xref(registry, keys.source_namespace, keys.object_type)
    counts = R.load_counts(R.profile_ids(staged_lines(lines).select("ext_id"), scope))
    load = counts.select(F.struct("n_discrepancies", "n_associations")).scalar()
    target = F.col("namespace_key") == F.lit(keys.target_namespace)
    reg_counts = registry.select(
        F.struct(
            (F.max("accession_key") + 1).cast("bigint").alias("next_key"),
            F.count(F.when(target, True)).alias("n_target_rows"),
        )
    ).scalar()
    return spark.range(1).select(
        feed_counts["n_lines"].alias("n_lines"),
        feed_counts["n_invalid"].alias("n_invalid"),
        feed_counts["n_feed"].alias("n_feed"),
        load["n_discrepancies"].alias("n_discrepancies"),
        load["n_associations"].alias("n_associations"),
        reg_counts["next_key"].alias("next_key"),
        reg_counts["n_target_rows"].alias("n_target_rows"),
        ((feed_counts["n_feed"] > 0) & (load["n_associations"] > 0)).alias("would_refresh"),
    )


def load_bulk_file(spark: SparkSession, bulk_path: str, registry_path: str) -> DataFrame:
    """Parse a bulk file by field position and append its rows to the registry table.

    A line without exactly 13 fields, or a field that does not parse, fails the
    write job; Spark's commit protocol then discards every task's output, so
    no partial append remains.
    """
    reg.append_rows(text.read_bulk_file(spark, bulk_path), registry_path)
    spark.catalog.refreshByPath(registry_path)
    return reg.read_registry_table(spark, registry_path)


def refresh_with_concurrent_readers(
    spark: SparkSession,
    snapshot_root: str,
    id_lines: DataFrame,
    lookups: dict[str, DataFrame],
    work_dir: str,
    config: LoadConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The whole load against a versioned registry (see :mod:`xrefspark.sources.snapshots`).

    Readers of the registry see the old version until the new manifest commits,
    then the new one; the target namespace is never visible half-replaced.
    Returns the registry of the newly committed version.
    """
    feed = stage_feed(spark, id_lines, work_dir)
    outcome = reconcile(
        spark, feed, snapshots.read_snapshot(spark, snapshot_root), lookups, config,
        f"{work_dir}/report", f"{work_dir}/bulk",
    )
    if outcome.n_associations == 0:
        raise NoNewRowsError("no link was accepted; the registry is unchanged")
    snapshots.replace_namespace_snapshot(
        spark, snapshot_root, outcome.staged_rows, outcome.keys.target_namespace
    )
    return snapshots.read_snapshot(spark, snapshot_root)
