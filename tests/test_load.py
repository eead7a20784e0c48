"""The refresh: gates, lookups, reruns and untouched namespaces."""

import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import golden
from xrefspark.operators.lookups import NameResolutionError
from xrefspark.plans import load
from xrefspark.plans.context import LoadContext
from xrefspark.sources import registry as reg
from xrefspark.sources import snapshots, text


def make_registry(spark, tables, folder):
    path = str(folder / "registry")
    reg.write_registry_table(LoadContext(spark, tables).registry, path)
    return path


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def tables(tmp_path):
    return str(golden.write_tables(tmp_path))


def test_full_load_replaces_only_the_target_namespace(spark, tables, tmp_path):
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    before = snapshot(reg.read_registry_table(spark, path).where("namespace_key <> 20"))
    after = load.full_load(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "work"))
    assert snapshot(after.where("namespace_key <> 20")) == before
    target = after.where("namespace_key = 20").orderBy("accession_key").collect()
    assert [r["accession_key"] for r in target] == [51, 52, 53, 54, 55]
    assert after.count() == 21
    report = text.read_lines(spark, str(tmp_path / "work" / "report")).count()
    assert report == 18


def test_rerun_gives_same_links_with_higher_keys(spark, tables, tmp_path):
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    first = load.full_load(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w1"))
    links1 = sorted((r["acc_id"], r["object_key"]) for r in first.where("namespace_key = 20").collect())
    second = load.full_load(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w2"))
    rows2 = second.where("namespace_key = 20").collect()
    assert sorted((r["acc_id"], r["object_key"]) for r in rows2) == links1
    assert min(r["accession_key"] for r in rows2) == 56


def test_empty_feed_stops_at_the_first_gate(spark, tmp_path):
    tables = str(golden.write_tables(tmp_path, feed=["", "\t"]))
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    before = snapshot(reg.read_registry_table(spark, path))
    with pytest.raises(load.FeedEmptyError):
        load.full_load(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "work"))
    assert snapshot(reg.read_registry_table(spark, path)) == before


def test_nothing_accepted_stops_at_the_second_gate_after_the_report(spark, tmp_path):
    tables = str(golden.write_tables(tmp_path, feed=["500", "500", "999"]))
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    before = snapshot(reg.read_registry_table(spark, path))
    with pytest.raises(load.NoNewRowsError):
        load.full_load(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "work"))
    assert snapshot(reg.read_registry_table(spark, path)) == before
    lines = [r["line"] for r in text.read_lines(spark, str(tmp_path / "work" / "report")).orderBy("line_no").collect()]
    assert lines[-1] == "Number of discrepancies: 2"
    after = load.replace_namespace(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w2"))
    assert snapshot(after) == before


@pytest.mark.parametrize(
    "lookups",
    [
        {"logical_db": [(10, "Entrez Gene"), (30, "Other")], "object_type": [(1, "Marker")], "load_user": [(100, "profile link load")]},
        {"logical_db": [(10, "Entrez Gene"), (20, "GEO"), (21, "GEO")], "object_type": [(1, "Marker")], "load_user": [(100, "profile link load")]},
        {"logical_db": [(10, "Entrez Gene"), (20, "GEO ")], "object_type": [(1, "Marker")], "load_user": [(100, "profile link load")]},
        {"logical_db": [(10, "Entrez Gene"), (20, "GEO")], "object_type": [(1, "Marker ")], "load_user": [(100, "profile link load")]},
        {"logical_db": [(10, "Entrez Gene"), (20, "GEO")], "object_type": [(1, "Marker")], "load_user": [(100, "Profile Link Load")]},
    ],
)
def test_lookup_names_must_be_on_exactly_one_row(spark, tmp_path, lookups):
    tables = str(golden.write_tables(tmp_path, lookups=lookups))
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    before = snapshot(reg.read_registry_table(spark, path))
    with pytest.raises(NameResolutionError):
        load.full_load(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "work"))
    assert snapshot(reg.read_registry_table(spark, path)) == before


def test_resume_loads_staged_rows_once(spark, tables, tmp_path):
    ctx = LoadContext(spark, tables)
    full = make_registry(spark, tables, tmp_path / "a")
    expected = snapshot(load.full_load(spark, full, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "wa")))
    deleted = str(tmp_path / "deleted")
    reg.write_registry_table(ctx.registry.where("namespace_key <> 20"), deleted)
    bulk = str(tmp_path / "wa" / "bulk")
    assert snapshot(load.resume_refresh(spark, deleted, bulk, 20)) == expected
    assert snapshot(load.resume_refresh(spark, deleted, bulk, 20)) == expected
    with pytest.raises(reg.RefreshError):
        load.resume_refresh(spark, deleted, str(tmp_path / "missing"), 20)


def test_bulk_file_round_trip_and_bad_lines(spark, tables, tmp_path):
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    after = load.full_load(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "work"))
    parsed = text.read_bulk_file(spark, str(tmp_path / "work" / "bulk"))
    assert snapshot(parsed) == snapshot(after.where("namespace_key = 20"))
    bad = str(tmp_path / "bad")
    spark.createDataFrame([("1\t2\t3",)], "value STRING").write.text(bad)
    with pytest.raises(Exception):
        text.read_bulk_file(spark, bad).collect()


def test_upsert_keeps_unchanged_rows(spark, tables, tmp_path):
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    target = load.upsert_target_links(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "work"))
    rows = sorted((r["accession_key"], r["acc_id"], r["object_key"]) for r in target.collect())
    # '9' -> 501 was already linked as key 40 and keeps it; the rest are new from 51.
    assert rows == [(40, "9", 501), (51, "10", 502), (52, "ABC", 511), (53, "GM007", 503), (54, "gm007", 503)]


def test_snapshot_readers_see_whole_versions(spark, tables, tmp_path):
    ctx = LoadContext(spark, tables)
    root = str(tmp_path / "snap")
    snapshots.create_snapshot(ctx.registry, root)
    old = snapshot(snapshots.read_snapshot(spark, root))
    old_paths = [p for _, p in snapshots.current_parts(spark, root)]
    new = load.refresh_with_concurrent_readers(spark, root, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w"))
    assert new.where("namespace_key = 20").count() == 5
    assert snapshot(new.where("namespace_key <> 20")) == [r for r in old if r[4] != 20]
    # A reader holding the previous version's folders still reads the old registry.
    held = spark.read.parquet(*old_paths).select(*new.columns)
    assert snapshot(held) == old


def test_upsert_writes_nothing_when_nothing_changed(spark, tables, tmp_path):
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    first = snapshot(load.upsert_target_links(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w1")))
    files = sorted(p.name for p in (tmp_path / "registry" / "namespace_key=20").iterdir())
    second = snapshot(load.upsert_target_links(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w2")))
    assert second == first
    assert sorted(p.name for p in (tmp_path / "registry" / "namespace_key=20").iterdir()) == files


def test_upsert_appends_only_new_links(spark, tmp_path):
    # The old target row for '9' matches its accepted link; '10' is new; nothing goes.
    links = [row for row in golden.REGISTRY_LINKS if row[0] != 50]
    tables = str(golden.write_tables(tmp_path, links=links, feed=["9", "10"]))
    ctx = LoadContext(spark, tables)
    path = make_registry(spark, tables, tmp_path)
    files = sorted(p.name for p in (tmp_path / "registry" / "namespace_key=20").iterdir())
    target = load.upsert_target_links(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w"))
    assert sorted((r["accession_key"], r["acc_id"]) for r in target.collect()) == [(40, "9"), (41, "10")]
    after = sorted(p.name for p in (tmp_path / "registry" / "namespace_key=20").iterdir())
    assert set(files) <= set(after) and len(after) > len(files)


def test_a_bad_bulk_line_appends_nothing(spark, tables, tmp_path):
    path = make_registry(spark, tables, tmp_path)
    before = snapshot(reg.read_registry_table(spark, path))
    good = "\t".join(["70", "77", "", "77", "20", "601", "1", "1", "1", "100", "100", "2026-04-01", "2026-04-01"])
    bad = good.replace("2026-04-01", "not a date", 1).replace("70", "71", 1)
    bulk = tmp_path / "bulk"
    bulk.mkdir()
    (bulk / "part-00000.txt").write_text("\n".join([good] * 50 + [bad] + [good] * 50) + "\n")
    with pytest.raises(Exception):
        load.load_bulk_file(spark, str(bulk), path)
    spark.catalog.refreshByPath(path)
    assert snapshot(reg.read_registry_table(spark, path)) == before


def test_empty_inputs_fail_and_write_nothing(spark, tmp_path):
    import pandas as pd

    from xrefspark.plans import jobs

    (tmp_path / "t").mkdir()
    tables = golden.write_tables(tmp_path / "t", feed=["", "a\tb"])
    with pytest.raises(load.FeedEmptyError):
        jobs.stage_feed(spark, str(tables), str(tmp_path / "stage"))
    assert not (tmp_path / "stage" / "feed").exists()

    # A made-up catalog without mouse genes that have profiles.
    pd.DataFrame(
        {"ext_id": ["1", "2"], "symbol": ["A", None], "organism": ["Homo sapiens", "mus musculus"],
         "tax_id": [9606, 10090], "has_profiles": [True, True],
         "updated_at": pd.to_datetime(["2026-01-01", "2026-01-02"], utc=True)}
    ).astype({"tax_id": "int32"}).to_parquet(tables / "gene_catalog.parquet", index=False, coerce_timestamps="us")
    with pytest.raises(jobs.EmptyListError):
        jobs.catalog_fetch_feed_ids(spark, str(tables), str(tmp_path / "list"))
    assert not (tmp_path / "list").exists()

    # Made-up responses: one failed request and one successful page without IDs.
    pd.DataFrame(
        {"doc_id": [1, 2], "fetched_at": pd.to_datetime(["2026-03-02", "2026-03-03"], utc=True),
         "http_status": [503, 200], "query_term": [None, "q"], "xml": ["<html>", "<Result><IdList/></Result>"]}
    ).astype({"http_status": "int32", "query_term": "string"}).to_parquet(
        tables / "search_response.parquet", index=False, coerce_timestamps="us"
    )
    with pytest.raises(jobs.EmptyListError):
        jobs.fetch_feed_ids(spark, str(tables), str(tmp_path / "fetched"))
    assert not (tmp_path / "fetched").exists()


def test_failure_after_the_delete_reloads_the_staged_rows(spark, tables, tmp_path, monkeypatch):
    ctx = LoadContext(spark, tables)
    path, other = str(tmp_path / "registry"), str(tmp_path / "other")
    reg.write_registry_table(ctx.registry, path)
    reg.write_registry_table(ctx.registry, other)
    expected = snapshot(load.full_load(spark, other, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w1")))
    overwrite, calls = reg.overwrite_namespaces, []

    def failing(rows, registry_path):
        calls.append(registry_path)
        if len(calls) == 1:
            shutil.rmtree(f"{registry_path}/namespace_key=20")
            raise OSError("stopped between delete and rename")
        overwrite(rows, registry_path)

    monkeypatch.setattr(reg, "overwrite_namespaces", failing)
    assert snapshot(load.full_load(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w2"))) == expected
    assert len(calls) == 2


def run_load(name, ctx, path, work):
    """One of the jobs that write the target namespace."""
    if name == "roll_back_target":
        runs = ctx.spark.createDataFrame([(1, "2026-01-12 00:00:00", "x")], "run_id BIGINT, started_at STRING, ended_at STRING")
        lines = [(i, 1, "bulk", f"{i}", None, i, 500) for i in range(9)]
        schema = "line_id BIGINT, run_id BIGINT, kind STRING, ext_id STRING, rule INT, accession_key BIGINT, object_key BIGINT"
        runs = runs.withColumn("started_at", runs["started_at"].cast("timestamp"))
        return load.roll_back_target(ctx.spark, path, runs, ctx.spark.createDataFrame(lines, schema), ctx.lookups, work)
    return getattr(load, name)(ctx.spark, path, ctx.tables.id_feed, ctx.lookups, work)


@pytest.mark.parametrize("job", ["full_load", "upsert_target_links", "roll_back_target"])
@pytest.mark.parametrize("before_first_load", [False, True])
def test_a_write_that_fails_twice_leaves_the_target_as_it_was(spark, tables, tmp_path, monkeypatch, job, before_first_load):
    ctx = LoadContext(spark, tables)
    path = str(tmp_path / "registry")
    reg.write_registry_table(ctx.registry.where("namespace_key <> 20" if before_first_load else "true"), path)
    before = snapshot(reg.read_registry_table(spark, path))
    append, overwrite, calls = reg.append_rows, reg.overwrite_namespaces, []

    def failing(rows, registry_path, write=overwrite):
        """The old rows go, part of the new ones comes, then the write stops."""
        calls.append(registry_path)
        if len(calls) < 3:
            shutil.rmtree(f"{registry_path}/namespace_key=20", ignore_errors=True)
            append(rows.limit(2), registry_path)
            raise OSError("stopped between delete and rename")
        write(rows, registry_path)

    monkeypatch.setattr(reg, "overwrite_namespaces", failing)
    monkeypatch.setattr(reg, "append_rows", lambda rows, registry_path: failing(rows, registry_path, append))
    with pytest.raises(reg.RefreshError):
        run_load(job, ctx, path, str(tmp_path / "work"))
    spark.catalog.refreshByPath(path)
    assert snapshot(reg.read_registry_table(spark, path)) == before
    assert len(calls) >= 2


@pytest.mark.parametrize("feed", [None, ["9", "10"]])
def test_a_merge_that_fails_once_ends_as_if_it_had_not(spark, tmp_path, monkeypatch, feed):
    links = [row for row in golden.REGISTRY_LINKS if feed is None or row[0] != 50]
    tables = str(golden.write_tables(tmp_path, links=links, **({"feed": feed} if feed else {})))
    ctx = LoadContext(spark, tables)
    path, other = str(tmp_path / "registry"), str(tmp_path / "other")
    reg.write_registry_table(ctx.registry, path)
    reg.write_registry_table(ctx.registry, other)
    expected = snapshot(load.upsert_target_links(spark, other, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w1")))
    writes, calls = {n: getattr(reg, n) for n in ("append_rows", "overwrite_namespaces")}, []

    def failing(name):
        def write(rows, registry_path):
            calls.append(name)
            if len(calls) == 1:
                shutil.rmtree(f"{registry_path}/namespace_key=20")
                raise OSError("stopped after the delete")
            writes[name](rows, registry_path)

        return write

    for name in writes:
        monkeypatch.setattr(reg, name, failing(name))
    merged = load.upsert_target_links(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w2"))
    assert snapshot(merged) == expected
    assert calls == [("overwrite_namespaces" if feed is None else "append_rows"), "overwrite_namespaces"]
    again = load.upsert_target_links(spark, path, ctx.tables.id_feed, ctx.lookups, str(tmp_path / "w3"))
    assert snapshot(again) == expected and len(calls) == 2


def test_snapshot_refresh_can_be_retried_after_a_stop_before_its_commit(spark, tables, tmp_path, monkeypatch):
    root = str(tmp_path / "snapshots")
    registry = LoadContext(spark, tables).registry
    snapshots.create_snapshot(registry, root)
    rows = registry.where("namespace_key = 20").limit(1)
    commit = snapshots._commit_manifest

    def stopped(*args):
        raise OSError("stopped")

    monkeypatch.setattr(snapshots, "_commit_manifest", stopped)
    with pytest.raises(OSError):
        snapshots.replace_namespace_snapshot(spark, root, rows, 20)
    monkeypatch.setattr(snapshots, "_commit_manifest", commit)
    snapshots.replace_namespace_snapshot(spark, root, rows, 20)
    assert snapshots.read_snapshot(spark, root).where("namespace_key = 20").count() == 1


def test_snapshots_tell_when_a_link_was_in_force(spark, tables, tmp_path):
    root = str(tmp_path / "snapshots")
    registry = LoadContext(spark, tables).registry
    snapshots.create_snapshot(registry, root)
    target = registry.where("namespace_key = 20")
    links = sorted(tuple(r) for r in target.select("acc_id", "object_key").distinct().collect())
    assert len(links) >= 2
    kept = links[0]
    days = [datetime(2026, 1, day, tzinfo=timezone.utc) for day in (5, 12, 19)]
    first = target.where((F.col("acc_id") == kept[0]) & (F.col("object_key") == kept[1]))
    for run, (rows, day) in enumerate(zip((first, target, first), days), 1):
        snapshots.replace_namespace_snapshot(spark, root, rows, 20, run, day)
    history = {(r["version"], r["namespace_key"]): r for r in snapshots.version_history(spark, root).collect()}
    assert [history[v, 20]["run_id"] for v in range(1, 5)] == [None, 1, 2, 3]
    assert [history[v, 20]["n_rows"] for v in range(1, 5)] == [target.count(), first.count()] * 2
    assert len({history[v, 10]["part_folder"] for v in range(1, 5)}) == 1
    held = sorted(tuple(r)[:2] + tuple(r)[3:5] for r in snapshots.link_history(spark, root, 20).collect())
    assert held == sorted([(*kept, 1, 4)] + [(*link, v, v) for link in links[1:] for v in (1, 3)])
    seen = {r["first_version"]: (r["valid_from"], r["valid_to"]) for r in snapshots.link_history(spark, root, 20).where("last_version = 3").collect()}
    assert [t.day for t in seen[3]] == [12, 19]
