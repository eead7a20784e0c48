"""Separating links and surplus links, against plain searches through small graphs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from xrefspark.operators import clusters
from xrefspark.operators.skew import HOT_KEY_ROWS_CONF
from xrefspark.plans import checks, jobs
from xrefspark.plans.context import LoadContext


def neighbours(links):
    near = defaultdict(set)
    for node, obj in links:
        near["id", node].add(("object", obj))
        near["object", obj].add(("id", node))
    return near


def cluster_of(near, start):
    """IDs and objects reachable from one of them."""
    seen, todo = {start}, [start]
    while todo:
        new = near[todo.pop()] - seen
        seen |= new
        todo += new
    return seen


def kinds(part):
    return Counter(kind for kind, _ in part)


def separating(rows):
    """Every link taken out in turn."""
    counts = Counter((a.lower(), o) for _, a, o in rows if a is not None)
    ids, objects = Counter(a for a, _ in counts), Counter(o for _, o in counts)
    near, found = neighbours(counts), []
    for node, obj in counts:
        if ids[node] == 1 or objects[obj] == 1:
            continue
        whole = cluster_of(near, ("object", obj))
        links = neighbours(x for x in counts if ("object", x[1]) in whole and x != (node, obj))
        id_side, object_side = cluster_of(links, ("id", node)), cluster_of(links, ("object", obj))
        if id_side != object_side and all(kinds(p)[k] for p in (id_side, object_side) for k in ("id", "object")):
            component = min(o for kind, o in whole if kind == "object")
            found.append(
                (node, obj, component, counts[node, obj], kinds(id_side)["object"], kinds(object_side)["object"])
            )
    return sorted(found)


def fewest_removed(rows):
    """(component, rows, rows to remove), with a matching grown by one search at a time."""
    links = {(a.lower() if a is not None else ("none", k), o) for k, a, o in rows}
    near = defaultdict(list)
    for node, obj in links:
        near[obj].append(node)
    partner = {}

    def place(obj, tried):
        for node in near[obj]:
            if node not in tried:
                tried.add(node)
                if node not in partner or place(partner[node], tried):
                    partner[node] = obj
                    return True
        return False

    for obj in near:
        place(obj, set())
    component, done, ways = {}, set(), neighbours(links)
    for obj in sorted(near):
        if obj not in done:
            members = {o for kind, o in cluster_of(ways, ("object", obj)) if kind == "object"}
            done |= members
            component.update(dict.fromkeys(members, obj))
    n_rows = Counter(component[o] for _, _, o in rows)
    n_kept = Counter(component[o] for o in partner.values())
    return sorted((c, n, n - n_kept[c]) for c, n in n_rows.items() if n > 1)


def made_up_rows(seed):
    """Sparse and dense clusters, a chain, a closed chain, a hot object, repeated links and NULL IDs."""
    rng = random.Random(seed)
    links = [(f"A{rng.randrange(60)}", rng.randrange(60)) for _ in range(55)]
    links += [(f"d{rng.randrange(9)}", 100 + rng.randrange(7)) for _ in range(25)]
    links += [(f"chain{i + d}", 200 + i) for i in range(4) for d in (0, 1)]
    links += [(f"ring{(i + d) % 5}", 300 + i) for i in range(5) for d in (0, 1)] + [("ring0", 310), ("tail", 310)]
    links += [(f"hot{i}", 400) for i in range(30)] + [("hot3", 401), ("HOT4", 402), ("more", 402)]
    links += [(None, o) for o in (100, 203, 500, 500, 501)] + [("a1", 1), ("A1", 1), ("only", 600), ("", 601), ("", 602)]
    rng.shuffle(links)
    return [(i, a, o) for i, (a, o) in enumerate(links)]


@pytest.mark.parametrize("seed,hot_rows", [(1, None), (2, "3")])
def test_clusters_match_plain_searches(spark, seed, hot_rows):
    rows = made_up_rows(seed)
    scope = spark.createDataFrame(rows, "accession_key bigint, acc_id string, object_key bigint")
    if hot_rows:
        spark.conf.set(HOT_KEY_ROWS_CONF, hot_rows)
    try:
        assert sorted(tuple(r) for r in clusters.separating_links(scope).collect()) == separating(rows)
        judged = clusters.surplus_links(scope).collect()
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    check_proposal(rows, judged)


def check_proposal(rows, judged):
    """As few rows go as possible, and what stays is one to one."""
    n_rows, n_removed = Counter(r["component"] for r in judged), Counter(r["component"] for r in judged if r["surplus"])
    assert sorted((c, n, n_removed[c]) for c, n in n_rows.items()) == fewest_removed(rows)
    gone = {r["accession_key"] for r in judged if r["surplus"]}
    left = [(a, o) for k, a, o in rows if k not in gone]
    assert len({o for _, o in left}) == len(left)
    ids = [a.lower() for a, _ in left if a is not None]
    assert len(set(ids)) == len(ids)


def test_clusters_of_an_empty_scope(spark):
    scope = spark.createDataFrame([], "accession_key bigint, acc_id string, object_key bigint")
    assert clusters.separating_links(scope).collect() == []
    assert clusters.surplus_links(scope).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clusters_of_the_registry(spark, data_root, tmp_path, folder):
    tables = str(data_root / folder)
    scope = LoadContext(spark, tables).scope
    rows = [tuple(r) for r in scope.collect()]
    assert sorted(tuple(r) for r in checks.separating_links(spark, tables).collect()) == separating(rows)
    got = sorted(tuple(r) for r in jobs.propose_cleanup(spark, tables, str(tmp_path / "out")).collect())
    assert got == fewest_removed(rows)
    removed = spark.read.parquet(str(tmp_path / "out"))
    assert {r["component"]: r["count"] for r in removed.groupBy("component").count().collect()} == {c: n for c, _, n in got}
    assert spark_rows(removed.drop("component")) == spark_rows(
        scope.join(removed.select("accession_key"), "accession_key", "left_semi").select(*scope.columns)
    )
