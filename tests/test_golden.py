"""The hand-built golden case: every rule, the keys, the bulk file and the report."""

import pytest

import golden
from xrefspark.config import RULE_MESSAGES
from xrefspark.plans import jobs, reconciliation


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return str(golden.write_tables(tmp_path_factory.mktemp("golden")))


def values(df, col):
    return sorted(r[col] for r in df.collect())


def test_rules(spark, tables):
    assert values(reconciliation.unmatched_ids(spark, tables), "ext_id") == sorted(golden.RULE1)
    assert values(reconciliation.multi_match_ids(spark, tables), "ext_id") == golden.RULE2
    assert values(reconciliation.shared_object_ids(spark, tables), "ext_id") == golden.RULE3
    assert values(reconciliation.multi_id_objects(spark, tables), "object_key") == golden.MULTI_ID_OBJECTS
    disc = reconciliation.discrepancies(spark, tables).collect()
    assert len(disc) == 11
    assert {r["message"] for r in disc if r["rule"] == 1} == {RULE_MESSAGES[1]}
    assert len(reconciliation.flagged_ids(spark, tables).collect()) == 9


def test_case_is_kept_and_matching_ignores_it(spark, tables):
    accepted = {r["ext_id"]: r["object_key"] for r in reconciliation.exclude_flagged(spark, tables).collect()}
    assert accepted == {"10": 502, "9": 501, "ABC": 511, "GM007": 503, "gm007": 503}
    twins = reconciliation.objects_with_twin_links(spark, tables).collect()
    assert [(r["object_key"], list(r["spellings"])) for r in twins] == [(503, ["GM007", "gm007"])]


def test_keys_start_after_every_old_key_in_text_order(spark, tables):
    assert reconciliation.next_key(spark, tables).first()["next_key"] == 51
    keyed = sorted((r["accession_key"], r["ext_id"]) for r in reconciliation.assign_keys(spark, tables).collect())
    assert keyed == [(51, "10"), (52, "9"), (53, "ABC"), (54, "GM007"), (55, "gm007")]


def test_bulk_file_lines(spark, tables, tmp_path):
    lines = jobs.write_bulk_file(spark, tables, str(tmp_path / "bulk")).orderBy("accession_key").collect()
    assert [r["line"] for r in lines] == golden.BULK_LINES
    assert all(r["line"].count("\t") == 12 for r in lines)


def test_report_layout(spark, tables, tmp_path):
    lines = [r["line"] for r in jobs.render_report(spark, tables, str(tmp_path / "report")).orderBy("line_no").collect()]
    assert lines[0] == " " * 26 + "GEO Discrepancy Report"
    assert lines[1] == " " * 24 + "(2026-04-01 00:00:00)"
    assert lines[2] == ""
    assert lines[3] == "EntrezGene ID".ljust(15) + "  " + "Discrepancy".ljust(75)
    assert lines[4] == "-" * 15 + "  " + "-" * 75
    body = lines[5:-2]
    assert len(body) == 11
    assert body[0] == "600".ljust(15) + "  " + RULE_MESSAGES[1].ljust(75)
    assert body[4] == "LONG-IDENTIFIER-0001  " + RULE_MESSAGES[1].ljust(75)
    assert len(body[4]) == 97 and all(len(b) == 92 for b in body if not b.startswith("LONG"))
    assert [b[:3] for b in body[5:8]] == ["200", "400", "500"]
    assert lines[-2:] == ["", "Number of discrepancies: 11"]


def test_staging_sets_aside_invalid_lines(spark, tables, tmp_path):
    staged = jobs.stage_feed(spark, tables, str(tmp_path / "stage"))
    assert staged.count() == 16
    reasons = sorted((r["ext_id"], r["reason"]) for r in jobs.quarantined_lines(spark, str(tmp_path / "stage")).collect())
    assert reasons == [("", "empty"), ("12\t3", "tab"), ("45\r", "line break")]


def test_counts(spark, tables):
    row = reconciliation.load_counts(spark, tables).first()
    assert (row["n_discrepancies"], row["n_associations"]) == (11, 5)
    counts = {r["rule"]: (r["n_rows"], r["n_ids"]) for r in reconciliation.discrepancy_counts(spark, tables).collect()}
    assert counts == {1: (5, 4), 2: (3, 3), 3: (3, 3)}
    overlap = {r["rule_set"]: (r["n_spellings"], r["n_report_rows"]) for r in reconciliation.rule_overlap(spark, tables).collect()}
    assert overlap == {"1": (4, 5), "2": (2, 2), "3": (2, 2), "2,3": (1, 2), "accepted": (5, 0)}


def test_unmatched_spellings_found_elsewhere(spark, tables):
    from xrefspark.plans import checks

    got = sorted(tuple(r) for r in checks.unmatched_elsewhere(spark, tables).collect())
    # '600' is a link of another object type, '700' of another namespace, '999' an old target row.
    assert got == [("600", 10, 2, 1, 1), ("700", 30, 1, 1, 1), ("999", 20, 2, 1, 1)]
