"""Near misses, missing parts of search results, and registry copies, against plain Python."""

import random
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from xrefspark.operators.curation import correctable_links, near_misses
from xrefspark.plans import checks, load
from xrefspark.plans.context import LoadContext
from xrefspark.sources import registry as reg


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_misses_match_comparing_all_pairs(spark):
    rng = random.Random(2)
    # Made-up IDs: short, repetitive, with spaces, full-width digits and characters beyond the basic plane.
    word = lambda n: "".join(rng.choice("aab1 ２😀") for _ in range(n))
    feed = sorted({word(rng.randrange(1, 6)) for _ in range(150)} | {"x" * 3000, "x" * 1500 + "y" + "x" * 1499, "AB", "ab"})
    links = [(word(rng.randrange(0, 6)), i % 7) for i in range(150)] + [("x" * 3001, 1), (None, 2), ("x" * 2999 + "Z", 3)]
    known = {a.lower() for a, _ in links if a is not None}
    unmatched = [t for t in feed if t.lower() not in known]
    objects = defaultdict(set)
    for acc_id, object_key in links:
        if acc_id is not None:
            objects[acc_id.lower()].add(object_key)
    catalog = sorted(known)[::2]
    expected = sorted(
        (t, r, len(objects[r]), r in catalog) for t in unmatched for r in known if one_edit(t.lower(), r)
    )
    got = near_misses(
        spark.createDataFrame([(t,) for t in unmatched], "ext_id string"),
        spark.createDataFrame(links, "acc_id string, object_key bigint"),
        spark.createDataFrame([(c.upper(),) for c in catalog], "ext_id string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_correctable_links_are_the_clear_typing_errors(spark):
    # Made-up IDs. Each case has letters of its own, so that only its IDs are close.
    scope = [
        (1, "Aaaax", 10),  # the only error near aaaa1
        (2, "bbbbx", 20),  # the catalog knows it
        (3, "ccccx", 30),  # the feed has it
        (4, "ddddx", 40), (5, "ddddy", 41),  # either may be meant
        (6, "eeeex", 50),  # two feed IDs are near
        (7, "ffffx", 60), (8, "other", 60),  # its object has another link
        (9, "ggggx", 70), (10, "GGGGX", 71),  # on two rows
        (11, "hhhhx", 80),  # the feed lists hhhh1 twice
        (12, "iiiix", 90), (13, "iiiiy", 91),  # the catalog knows iiiiy, so iiiix is meant
        (14, None, 100),
    ]
    feed = [(f"{c * 4}1", 1 + (c == "h"), 0) for c in "abcdefghi"] + [("eeee2", 1, 0), ("ccccX", 1, 1)]
    got = correctable_links(
        spark.createDataFrame(feed, "ext_id string, f bigint, x bigint"),
        spark.createDataFrame(scope, "accession_key bigint, acc_id string, object_key bigint"),
        spark.createDataFrame([("bbbbx",), ("IIIIy",)], "ext_id string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == [("aaaa1", 1, "Aaaax", 10), ("iiii1", 12, "iiiix", 90)]


def missing(pages):
    """Positions that no page covers, found one by one."""
    covered, sizes = defaultdict(set), defaultdict(int)
    for query, size, first, n in pages:
        sizes[query] = max(sizes[query], size)
        covered[query].update(range(first, first + n))
    found = []
    for query, size in sizes.items():
        start = None
        for pos in range(size + 1):
            gap = pos < size and pos not in covered[query]
            if gap and start is None:
                start = pos
            if not gap and start is not None:
                found.append((query, start, pos - 1, pos - start))
                start = None
    return sorted(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_missing_ranges_of_saved_responses(spark, data_root, folder):
    tables = str(data_root / folder)
    bad = {r["doc_id"] for r in checks.validate_responses(spark, tables).collect()}
    pages = []
    for r in pd.read_parquet(f"{tables}/search_response.parquet").itertuples():
        if r.doc_id in bad:
            continue
        root = ET.fromstring(re.sub(r"<!DOCTYPE[^>]*>", "", r.xml))
        text = [root.findtext(f".//{name}") for name in ("Query", "Count", "Offset")]
        if None not in text and all(re.fullmatch("[0-9]+", t) for t in text[1:]):
            pages.append((text[0], int(text[1]), int(text[2]), len(root.findall(".//IdList//Id"))))
    assert pages
    assert sorted(tuple(r) for r in checks.missing_result_ranges(spark, tables).collect()) == missing(pages)


def test_a_synchronised_copy_equals_the_registry(spark, data_root, tmp_path):
    current = LoadContext(spark, str(data_root / "sf0.001")).registry
    key = F.col("accession_key")
    outdated = (
        current.where((key % 50 != 0) & (F.col("namespace_key") != 20))
        .withColumn("acc_id", F.when(key % 70 == 1, F.lit(None)).otherwise(F.col("acc_id")))
        .withColumn("namespace_key", F.when(key % 90 == 2, 777).otherwise(F.col("namespace_key")))
        .unionByName(current.limit(3).withColumn("accession_key", -key))
    )
    path = str(tmp_path / "copy")
    reg.write_registry_table(outdated, path)
    found = load.sync_registry_copy(spark, current, path, str(tmp_path / "w1")).collect()
    assert {r["change"] for r in found} == {"added", "removed", "changed"}
    assert spark_rows(reg.read_registry_table(spark, path)) == spark_rows(current)
    assert load.sync_registry_copy(spark, current, path, str(tmp_path / "w2")).collect() == []


def shuffled_rows(plan) -> int:
    """Most rows that one exchange of an executed plan wrote."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if "QueryStage" in name:
        return shuffled_rows(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    own = written.get().value() if written.isDefined() else 0
    children = plan.children()
    return max([own, *(shuffled_rows(children.apply(i)) for i in range(children.size()))])


def test_finding_emptied_namespaces_moves_no_registry_rows(spark, data_root, tmp_path, monkeypatch):
    registry = LoadContext(spark, str(data_root / "sf0.001")).registry
    path = str(tmp_path / "copy")
    reg.write_registry_table(registry.withColumn("created_by_key", F.lit(-1)), path)
    current = registry.where(F.col("namespace_key") != 23)
    collected, collect = [], type(current).collect
    monkeypatch.setattr(type(current), "collect", lambda df: collected.append(df) or collect(df))
    # As with a registry that is too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        load.sync_registry_copy(spark, current, path, str(tmp_path / "work"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.undo()
    assert spark_rows(reg.read_registry_table(spark, path)) == spark_rows(current)
    found = spark.read.parquet(str(tmp_path / "work" / "differences")).count()
    assert found == registry.count()
    assert 0 < max(shuffled_rows(df._jdf.queryExecution().executedPlan()) for df in collected) < found / 10
