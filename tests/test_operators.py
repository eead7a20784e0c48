"""Operators against brute-force versions on small built rows."""

import random

import pytest
from pyspark.sql import functions as F

import golden
from xrefspark.functions.ids import split_numeric, split_prefix
from xrefspark.operators import graph as G
from xrefspark.operators.numbering import first_rows, number_rows
from xrefspark.operators.skew import HOT_KEY_ROWS_CONF
from xrefspark.plans import checks, reconciliation
from xrefspark.streaming.response_streams import fetch_sessions


def test_split_of_ids(spark):
    cases = [
        ("007", "", 7), ("Gm16066", "Gm", 16066), ("ABC", "ABC", None), ("LOC12a", "LOC12a", None),
        ("99999999999999999999", "", None), ("x１２", "x１２", None), (" 12", " ", 12), ("12 ", "12 ", None),
        ("", "", None), (None, None, None), ("E-MTAB-500", "E-MTAB-", 500), ("ab12\n", "ab12\n", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "a STRING")
    got = [(r[0], r[1], r[2]) for r in df.select("a", split_prefix("a"), split_numeric("a")).collect()]
    assert got == cases


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_numbering_is_gap_free_and_independent_of_partitions(spark, parts):
    rng = random.Random(parts)
    keys = rng.sample(range(100000), 500)
    df = spark.createDataFrame([(f"id{k}",) for k in keys], "ext_id STRING").repartition(5)
    got = sorted((r["n"], r["ext_id"]) for r in number_rows(df, ["ext_id"], "n", 1000, parts).collect())
    assert got == list(enumerate(sorted(f"id{k}" for k in keys), start=1000))


def test_hot_keys_take_the_broadcast_path_with_the_same_result(spark, data_root):
    tables = str(data_root / "sf0.001")
    plain = sorted(tuple(r) for r in reconciliation.discrepancies(spark, tables).collect())
    spark.conf.set(HOT_KEY_ROWS_CONF, "1")
    try:
        split = sorted(tuple(r) for r in reconciliation.discrepancies(spark, tables).collect())
        profile = sorted(tuple(r) for r in reconciliation.id_profile(spark, tables).collect())
        salted = sorted(tuple(r) for r in reconciliation.match_ids(spark, tables).collect())
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert split == plain
    assert profile == sorted(tuple(r) for r in reconciliation.id_profile(spark, tables).collect())
    assert salted == sorted(tuple(r) for r in reconciliation.match_ids(spark, tables).collect())


def brute_components(edges, objects):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for node, obj in edges:
        parent[find(("n", node))] = find(("o", obj))
    groups = {}
    for obj, n_rows in objects.items():
        groups.setdefault(find(("o", obj)), []).append((obj, n_rows))
    nodes = {}
    for node, _ in edges:
        nodes.setdefault(find(("n", node)), set()).add(node)
    out = set()
    for root, objs in groups.items():
        out.add((min(o for o, _ in objs), len(nodes.get(root, ())), len(objs), sum(n for _, n in objs)))
    return out


@pytest.mark.parametrize("hot_rows", [None, "1"])
def test_components_match_union_find(spark, hot_rows):
    if hot_rows:
        spark.conf.set(HOT_KEY_ROWS_CONF, hot_rows)
    try:
        check_components_against_union_find(spark)
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)


def check_components_against_union_find(spark):
    rng = random.Random(7)
    edges = {(f"i{rng.randrange(300)}", rng.randrange(200)) for _ in range(400)}
    edges |= {(f"chain{i}", 1000 + i) for i in range(30)} | {(f"chain{i + 1}", 1000 + i) for i in range(30)}
    objects = {o: rng.randrange(1, 4) for _, o in edges}
    objects[5000] = 2  # an object with only NULL-ID rows
    e = spark.createDataFrame(sorted(edges), "node STRING, object_key BIGINT")
    o = spark.createDataFrame(sorted(objects.items()), "object_key BIGINT, n_rows BIGINT")
    stats, _ = G.components(e, o)
    assert {tuple(r) for r in stats.collect()} == brute_components(edges, objects)


def test_xref_components_on_golden(spark, tmp_path):
    tables = str(golden.write_tables(tmp_path))
    got = {tuple(r) for r in checks.xref_components(spark, tables).collect()}
    # 504 and 505 share '200'; 506 holds '300' and '301'; 512 holds '800' and a NULL-ID row.
    assert (504, 1, 2, 2) in got and (506, 2, 1, 2) in got and (512, 1, 1, 2) in got
    clusters = {r["ext_id"]: (r["component"], r["n_objects"]) for r in checks.feed_ambiguity_clusters(spark, tables).collect()}
    assert clusters["200"] == (504, 2) and clusters["gm007"] == clusters["GM007"] == (503, 1)


def test_fetch_sessions_match_a_sequential_scan(spark):
    rng = random.Random(3)
    times, t = [], 0
    for _ in range(300):
        t += rng.choice([60, 600, 1700, 1900, 7200])
        times.append(t)
    rng.shuffle(times)
    rows = [(i, times[i], 200 if i % 7 else 503) for i in range(len(times))]
    df = spark.createDataFrame(rows, "doc_id BIGINT, s BIGINT, http_status INT").select(
        "doc_id", F.timestamp_seconds("s").alias("fetched_at"), "http_status"
    )
    got = sorted((r["n_responses"], r["n_failed"]) for r in fetch_sessions(df).collect())
    ordered = sorted(rows, key=lambda r: r[1])
    sessions, current = [], []
    for r in ordered:
        if current and r[1] - current[-1][1] > 1800:
            sessions.append(current)
            current = []
        current.append(r)
    sessions.append(current)
    assert got == sorted((len(s), sum(1 for r in s if r[2] != 200)) for s in sessions)


def test_estimates_within_tolerance(spark, data_root):
    tables = str(data_root / "sf0.01")
    feed = spark.read.parquet(f"{tables}/id_feed.parquet").where(
        "ext_id <> '' AND NOT contains(ext_id, '\t') AND NOT contains(ext_id, '\n') AND NOT contains(ext_id, '\r')"
    )
    exact = feed.agg(F.count_distinct("ext_id"), F.count_distinct(F.lower("ext_id"))).first()
    est = checks.approx_distinct_feed_ids(spark, tables).first()
    assert abs(est["n_spellings"] - exact[0]) <= 0.02 * exact[0]
    assert abs(est["n_folded"] - exact[1]) <= 0.02 * exact[1]
    reg = spark.read.parquet(f"{tables}/accession.parquet")
    total = reg.count()
    shares = {r["object_key"]: r["n"] / total for r in reg.groupBy("object_key").agg(F.count("*").alias("n")).collect()}
    heavy = {r["object_key"]: r["share"] for r in checks.approx_heavy_objects(spark, tables).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(heavy)
    assert all(shares[k] >= 0.005 and abs(s - shares[k]) <= 0.1 * shares[k] for k, s in heavy.items())
    quant = {r["q"]: (r["value"], r["max_links"]) for r in checks.approx_object_fanout_quantiles(spark, tables).collect()}
    fan = sorted(r["n_links"] for r in checks.object_fanout(spark, tables).collect())
    n = len(fan)
    for q, (value, top) in quant.items():
        ranks = [i + 1 for i, v in enumerate(fan) if v == value]
        assert any(abs(rk - q * n) <= 0.01 * n for rk in ranks)
        assert top == fan[-1]


@pytest.mark.parametrize("n", [1, 7, 60, 1000])
def test_first_rows_equal_a_global_sort(spark, n):
    rng = random.Random(n)
    keys = rng.sample(range(10**6), 400)
    df = spark.createDataFrame([(f"g{k}",) for k in keys], "ext_id STRING").repartition(6)
    got = sorted(r["ext_id"] for r in first_rows(df, ["ext_id"], n, 3).collect())
    assert got == sorted(f"g{k}" for k in keys)[:n]


def test_long_chains_converge_in_few_rounds(spark, monkeypatch):
    sums = []
    original = G._label_sum
    monkeypatch.setattr(G, "_label_sum", lambda labels: sums.append(1) or original(labels))
    n = 300
    edges = spark.createDataFrame(
        [(f"i{i}", i) for i in range(n)] + [(f"i{i}", i + 1) for i in range(n)], "node STRING, object_key BIGINT"
    )
    rows = spark.createDataFrame([(i, 1) for i in range(n + 1)], "object_key BIGINT, n_rows BIGINT")
    stats, _ = G.components(edges, rows)
    assert [tuple(r) for r in stats.collect()] == [(0, n, n + 1, n + 1)]
    assert len(sums) - 1 <= 12


def test_rounds_get_only_the_edges_of_ids_with_several_objects(spark, monkeypatch):
    seen = []
    original = G.edges_in_parts
    monkeypatch.setattr(G, "edges_in_parts", lambda edges: seen.append(edges.count()) or original(edges))
    edges = [(f"own{i}", i) for i in range(200)] + [("shared", 3), ("shared", 5), ("shared", 3), ("pair", 5), ("pair", 9)]
    objects = {i: 1 for i in range(201)}
    stats, nodes = G.components(
        spark.createDataFrame(edges, "node STRING, object_key BIGINT"),
        spark.createDataFrame(sorted(objects.items()), "object_key BIGINT, n_rows BIGINT"),
    )
    assert {tuple(r) for r in stats.collect()} == brute_components(edges, objects)
    tied = {5: 3, 9: 3}
    expected = [(f"own{i}", tied.get(i, i)) for i in range(200)] + [("pair", 3), ("shared", 3)]
    assert sorted(tuple(r) for r in nodes.collect()) == sorted(expected)
    assert seen == [5]


def test_components_of_the_real_registry_match_union_find(spark, data_root):
    import pandas as pd

    tables = data_root / "sf0.01"
    acc = pd.read_parquet(tables / "accession.parquet")
    links = acc[acc.acc_id.notna()]
    edges = set(zip(zip(links.namespace_key, links.acc_id.str.lower()), links.object_key))
    objects = acc.groupby("object_key").size().to_dict()
    expected = {c for c in brute_components(edges, objects) if c[2] >= 2}
    got = {(r["component"], r["n_ids"], r["n_objects"], r["n_rows"]) for r in checks.registry_components(spark, str(tables)).collect()}
    assert got == expected

    scope = acc[(acc.namespace_key == 23) & (acc.object_type_key == 2)]
    scope_links = scope[scope.acc_id.notna()]
    scope_edges = set(zip(scope_links.acc_id.str.lower(), scope_links.object_key))
    scope_objects = scope.groupby("object_key").size().to_dict()
    expected_scope = brute_components(scope_edges, scope_objects)
    got_scope = {tuple(r) for r in checks.xref_components(spark, str(tables)).collect()}
    assert got_scope == expected_scope


def test_feed_clusters_use_the_component_of_the_folded_text(spark, data_root):
    tables = str(data_root / "sf0.001")
    stats = {r["component"]: (r["n_ids"], r["n_objects"]) for r in checks.xref_components(spark, tables).collect()}
    profile = {r["ext_id"]: r for r in reconciliation.id_profile(spark, tables).collect()}
    clusters = checks.feed_ambiguity_clusters(spark, tables).collect()
    assert {r["ext_id"] for r in clusters} == {e for e, p in profile.items() if p["x"] >= 1}
    for r in clusters:
        assert stats[r["component"]] == (r["n_ids"], r["n_objects"])
        assert r["outcome"] == profile[r["ext_id"]]["outcome"]
        assert r["component"] <= profile[r["ext_id"]]["object_key"]


def test_fetch_sessions_of_the_saved_responses(spark, data_root, tmp_path):
    import pandas as pd

    from xrefspark.streaming.response_streams import stream_fetch_sessions

    tables = data_root / "sf0.1"
    saved = pd.read_parquet(tables / "search_response.parquet").sort_values(["fetched_at", "doc_id"])
    sessions, current, last = [], [], None
    for t, status in zip(saved.fetched_at, saved.http_status):
        if last is not None and (t - last) > pd.Timedelta(minutes=30):
            sessions.append(current)
            current = []
        current.append((t, status))
        last = t
    sessions.append(current)
    expected = sorted(
        (s[0][0].tz_convert(None).isoformat(), len(s), sum(1 for _, st in s if st != 200)) for s in sessions
    )
    got = sorted(
        (r["session_start"].isoformat(), r["n_responses"], r["n_failed"])
        for r in stream_fetch_sessions(spark, str(tables), str(tmp_path / "s")).collect()
    )
    assert got == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_a_plain_join(spark, how):
    from xrefspark.operators.skew import split_join

    rng = random.Random(11)
    # Key 0 is hot: it carries most of the big side's rows.
    big = [(0 if rng.random() < 0.6 else rng.randrange(1, 40), i) for i in range(600)]
    counts = {}
    for k, _ in big:
        counts[k] = counts.get(k, 0) + 1
    keyed = [(k, n, f"v{k}") for k, n in counts.items() if k % 3 != 1]
    b = spark.createDataFrame(big, "k INT, i INT")
    kd = spark.createDataFrame(keyed, "k INT, n BIGINT, v STRING")
    spark.conf.set(HOT_KEY_ROWS_CONF, "50")
    try:
        got = sorted(tuple(r) for r in split_join(b, kd, ["k"], "n", how).select(*sorted(b.join(kd, ["k"], how).columns)).collect())
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    plain = b.join(kd, ["k"], how)
    assert got == sorted(tuple(r) for r in plain.select(*sorted(plain.columns)).collect())


def test_salted_join_gives_every_pair_once(spark):
    from xrefspark.operators.skew import salted_join

    # Keys hot on the left, on the right and on both sides, and cold keys with one or two partners.
    big = [("hot", i) for i in range(1000)] + [(f"c{i % 20}", 1000 + i) for i in range(100)]
    other = [("hot", j) for j in range(3)] + [(f"c{i}", 100 + i) for i in range(20)] + [("c3", 999)]
    both = [("both", i) for i in range(50)]
    spark.conf.set(HOT_KEY_ROWS_CONF, "100")
    try:
        for left, right in ((big + both, other + both), (other + both, big + both)):
            a = spark.createDataFrame(left, "k STRING, i INT")
            b = spark.createDataFrame(right, "k STRING, j INT")
            got = sorted(tuple(r) for r in salted_join(a, b, "k", "i", "j").select("k", "i", "j").collect())
            expected = sorted((k, i, j) for k, i in left for k2, j in right if k == k2)
            assert len(expected) == 3000 + 100 + 5 + 2500
            assert got == expected
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)


def test_report_padding_counts_characters(spark):
    from xrefspark.functions.text import pad_line

    # Made-up IDs: ASCII, full-width digits, a character outside the basic plane, a long one.
    ids = ["12", "１２３", "a\U0001F600b", "X" * 20]
    df = spark.createDataFrame([(i, "msg") for i in ids], "e STRING, m STRING")
    got = [r[0] for r in df.select(pad_line("e", "m")).collect()]
    assert got == [e.ljust(15) + "  " + "msg".ljust(75) for e in ids]
