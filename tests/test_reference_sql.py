"""Each job against the reference SQL that states its result, run in DuckDB."""

import pytest

from conftest import duck, spark_rows, sql_rows
from xrefspark.plans import checks, history, jobs, reconciliation
from xrefspark.streaming import feed_streams

CASES = [
    (checks.namespace_summary, checks.NAMESPACE_SUMMARY_SQL),
    (checks.split_mismatches, checks.SPLIT_MISMATCHES_SQL),
    (checks.case_variant_ids, checks.CASE_VARIANT_IDS_SQL),
    (checks.feed_case_twins, checks.FEED_CASE_TWINS_SQL),
    (checks.padded_ids, checks.PADDED_IDS_SQL),
    (checks.object_fanout, checks.OBJECT_FANOUT_SQL),
    (checks.stale_target_links, checks.STALE_TARGET_LINKS_SQL),
    (checks.date_anomalies, checks.DATE_ANOMALIES_SQL),
    (checks.registry_growth, checks.REGISTRY_GROWTH_SQL),
    (checks.feed_duplicate_lines, checks.FEED_DUPLICATE_LINES_SQL),
    (checks.feed_spelling_repeats, checks.FEED_SPELLING_REPEATS_SQL),
    (checks.top_objects, checks.TOP_OBJECTS_SQL),
    (checks.unmatched_catalog_genes, checks.UNMATCHED_CATALOG_GENES_SQL),
    (checks.feed_catalog_drift, checks.FEED_CATALOG_DRIFT_SQL),
    (checks.validate_feed, checks.VALIDATE_FEED_SQL),
    (checks.orphan_references, checks.ORPHAN_REFERENCES_SQL),
    (checks.registry_link_repeats, checks.REGISTRY_LINK_REPEATS_SQL),
    (checks.delete_namespace, checks.DELETE_NAMESPACE_SQL),
    (checks.select_feed, checks.SELECT_FEED_SQL),
    (checks.unmatched_elsewhere, checks.UNMATCHED_ELSEWHERE_SQL),
    (checks.discrepancies_by_prefix, checks.DISCREPANCIES_BY_PREFIX_SQL),
    (checks.near_miss_ids, checks.NEAR_MISS_IDS_SQL),
    (checks.near_miss_links, checks.NEAR_MISS_LINKS_SQL),
    (checks.id_translation_table, checks.ID_TRANSLATION_TABLE_SQL),
    (reconciliation.id_profile, reconciliation.ID_PROFILE_SQL),
    (reconciliation.scope_xref, reconciliation.SCOPE_XREF_SQL),
    (reconciliation.match_ids, reconciliation.MATCH_IDS_SQL),
    (reconciliation.unmatched_ids, reconciliation.UNMATCHED_IDS_SQL),
    (reconciliation.multi_match_ids, reconciliation.MULTI_MATCH_IDS_SQL),
    (reconciliation.multi_id_objects, reconciliation.MULTI_ID_OBJECTS_SQL),
    (reconciliation.shared_object_ids, reconciliation.SHARED_OBJECT_IDS_SQL),
    (reconciliation.discrepancies, reconciliation.DISCREPANCIES_SQL),
    (reconciliation.flagged_ids, reconciliation.FLAGGED_IDS_SQL),
    (reconciliation.exclude_flagged, reconciliation.EXCLUDE_FLAGGED_SQL),
    (reconciliation.discrepancy_counts, reconciliation.DISCREPANCY_COUNTS_SQL),
    (reconciliation.load_counts, reconciliation.LOAD_COUNTS_SQL),
    (reconciliation.rule_overlap, reconciliation.RULE_OVERLAP_SQL),
    (reconciliation.id_fanout_histogram, reconciliation.ID_FANOUT_HISTOGRAM_SQL),
    (reconciliation.next_key, reconciliation.NEXT_KEY_SQL),
    (reconciliation.assign_keys, reconciliation.ASSIGN_KEYS_SQL),
    (reconciliation.split_accession, reconciliation.SPLIT_ACCESSION_SQL),
    (reconciliation.build_accession_rows, reconciliation.BUILD_ACCESSION_ROWS_SQL),
    (reconciliation.resolve_keys, reconciliation.RESOLVE_KEYS_SQL),
    (reconciliation.lookup_name_conflicts, reconciliation.LOOKUP_NAME_CONFLICTS_SQL),
    (reconciliation.scan_registry, reconciliation.SCAN_REGISTRY_SQL),
    (reconciliation.objects_with_twin_links, reconciliation.OBJECTS_WITH_TWIN_LINKS_SQL),
    (reconciliation.target_refresh_diff, reconciliation.TARGET_REFRESH_DIFF_SQL),
    (history.load_run_summary, history.LOAD_RUN_SUMMARY_SQL),
    (history.key_gap_audit, history.KEY_GAP_AUDIT_SQL),
    (history.discrepancy_history, history.DISCREPANCY_HISTORY_SQL),
    (history.rejudge_past_runs, history.REJUDGE_PAST_RUNS_SQL),
    (reconciliation.discrepancy_causes, reconciliation.DISCREPANCY_CAUSES_SQL),
    (jobs.catalog_fetch_pages, jobs.CATALOG_FETCH_PAGES_SQL),
    (jobs.clean_registry, jobs.CLEAN_REGISTRY_SQL),
    (jobs.stage_feed, jobs.STAGE_FEED_SQL),
    (jobs.reconcile_run, jobs.RECONCILE_RUN_SQL),
    (jobs.catalog_fetch_feed_ids, jobs.CATALOG_FETCH_FEED_IDS_SQL),
    (jobs.dry_run_load, jobs.DRY_RUN_LOAD_SQL),
    (jobs.write_bulk_file, jobs.WRITE_BULK_FILE_SQL),
    (jobs.render_report, jobs.RENDER_REPORT_SQL),
    (feed_streams.stream_id_profile, reconciliation.ID_PROFILE_SQL),
    (feed_streams.stream_discrepancy_counts, reconciliation.DISCREPANCY_COUNTS_SQL),
    (feed_streams.stream_hourly_lines, feed_streams.STREAM_HOURLY_LINES_SQL),
    (feed_streams.stream_sliding_lines, feed_streams.STREAM_SLIDING_LINES_SQL),
    (feed_streams.stream_first_seen, feed_streams.STREAM_FIRST_SEEN_SQL),
    (feed_streams.stream_late_lines, feed_streams.STREAM_LATE_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = data_root / folder
    df = job(spark, str(tables))
    columns, expected = sql_rows(duck(tables), sql)
    assert df.columns == columns
    assert spark_rows(df) == expected
