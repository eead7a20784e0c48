"""Properties on random small registries and feeds, against a brute-force profile."""

import collections

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

import golden
from xrefspark.operators.skew import HOT_KEY_ROWS_CONF
from xrefspark.plans import reconciliation

# Made-up IDs for the tests: a few texts in several spellings, with spaces, and invalid lines.
SPELLINGS = ["12", "012", "Gm7", "gm7", "GM7", "Loc3", "LOC3", " 12", "5", "x", "", "1\t2", "9\r"]
ids = st.sampled_from(SPELLINGS[:10]) | st.none()
links = st.lists(
    st.tuples(ids, st.sampled_from([10, 20, 30]), st.integers(500, 506), st.sampled_from([1, 1, 1, 2])),
    min_size=1,
    max_size=25,
)
feeds = st.lists(st.sampled_from(SPELLINGS), min_size=1, max_size=25)


def brute_profile(registry, feed):
    scope = [(a, o) for a, ns, o, t in registry if ns == golden.SOURCE and t == golden.MARKER]
    n_links = collections.Counter(o for _, o in scope)
    valid = [e for e in feed if e and not any(c in e for c in "\t\n\r")]
    out = {}
    for e, f in collections.Counter(valid).items():
        matched = [o for a, o in scope if a is not None and a.lower() == e.lower()]
        x = len(matched)
        shared = any(n_links[o] > 1 for o in matched)
        outcome = "unmatched" if x == 0 else ("accepted" if f == 1 and x == 1 and not shared else "flagged")
        out[e] = (f, x, shared, min(matched) if matched else None, outcome)
    return out


def write(tmp_path_factory, registry, feed):
    folder = tmp_path_factory.mktemp("prop")
    rows = [(i + 1, a, ns, o, t) for i, (a, ns, o, t) in enumerate(registry)]
    return str(golden.write_tables(folder, links=rows, feed=feed))


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(registry=links, feed=feeds)
def test_profile_matches_brute_force_and_keys_follow(spark, tmp_path_factory, registry, feed):
    tables = write(tmp_path_factory, registry, feed)
    expected = brute_profile(registry, feed)
    got = {r["ext_id"]: (r["f"], r["x"], r["shared"], r["object_key"], r["outcome"])
           for r in reconciliation.id_profile(spark, tables).collect()}
    assert got == expected
    flagged = {r["ext_id"] for r in reconciliation.flagged_ids(spark, tables).collect()}
    accepted = {r["ext_id"] for r in reconciliation.exclude_flagged(spark, tables).collect()}
    assert not flagged & accepted and flagged | accepted == set(expected)
    keys = sorted((r["accession_key"], r["ext_id"]) for r in reconciliation.assign_keys(spark, tables).collect())
    old_max = len(registry)
    assert [k for k, _ in keys] == list(range(old_max + 1, old_max + 1 + len(keys)))
    assert [e for _, e in keys] == sorted(accepted, key=lambda s: s.encode())


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(registry=links, feed=feeds)
def test_results_do_not_depend_on_partitioning(spark, tmp_path_factory, registry, feed):
    tables = write(tmp_path_factory, registry, feed)

    def run():
        return (
            sorted(tuple(r) for r in reconciliation.discrepancies(spark, tables).collect()),
            sorted(tuple(r) for r in reconciliation.build_accession_rows(spark, tables).collect()),
        )

    base = run()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        spark.conf.set(HOT_KEY_ROWS_CONF, "1")
        assert run() == base
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert run() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset(HOT_KEY_ROWS_CONF)
