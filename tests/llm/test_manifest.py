"""Manifests against a tree that is built level by level in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from xrefspark.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, digest string, size string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf the siblings on its way, as (before, after)."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            other = nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
            steps[leaf].append((other, "") if place % 2 else ("", other))
            at[leaf] = place // 2
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def expected(rows):
    """doc_id, leaf, steps, subroot and root of every row."""
    null_first = lambda v: (v is not None, v)
    groups = {}
    for row in sorted(rows, key=lambda r: (null_first(r[0]), leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf(r) for r in groups[lang]]) for lang in names}
    root, above = tree([trees[lang][0] for lang in names])
    return [
        (row[0], leaf(row), steps + more, trees[lang][0], root)
        for lang, more in zip(names, above)
        for row, steps in zip(groups[lang], trees[lang][1])
    ]


def rows(n, langs):
    rng = random.Random(n)
    found = [(i * 3 % 1009, "s", rng.choice(langs), i, f"text {i}", "x", "y", "z") for i in range(n)]
    odd = [(None,) * 8, (None, "s", "en", None, "", "x", "y", "z"), (7, None, "é", 3, None, "x", "y", "z"), (8, "s", "en", 1, "long " * 50_000, *"xyz")]
    return found + odd + [found[0]] * 3


@pytest.mark.parametrize("height", [1, 2, 12])
@pytest.mark.parametrize("n, langs", [(1, ["en"]), (70, ["en"]), (90, ["en", "en", "en", "de", "é", "z", None])])
def test_manifest_matches_a_tree_built_level_by_level(spark, height, n, langs):
    made = rows(n, langs)
    docs = spark.createDataFrame(made, SCHEMA).repartition(3).withColumn("leaf", manifest.leaf_hash(*manifest.FIELDS))
    leaves = docs.select("doc_id", "lang", "leaf", "tree", "digest", "size")
    got = manifest.with_witnesses(leaves, "lang", "doc_id", height).withColumn("folded", manifest.folded("leaf")).collect()
    assert all(r["folded"] == r["root"] for r in got)
    found = [(r["doc_id"], r["leaf"], [tuple(s) for s in r["steps"]], r["subroot"], r["root"]) for r in got]
    assert sorted(found, key=repr) == sorted(expected(made), key=repr)


def test_appended_blocks_close_at_any_size():
    for n in range(1, 40):
        leaves = [sha(str(i)) for i in range(n)]
        height = (n - 1).bit_length()
        root, before, after = manifest.append_all([x.encode() for x in leaves], height)
        steps = [[(b.decode(), a.decode()) for b, a in zip(*sides)] for sides in zip(before, after)]
        assert (root.decode(), steps) == tree(leaves)


def test_a_changed_row_no_longer_fits(spark):
    docs = spark.createDataFrame([(i, "en", sha(str(i))) for i in range(20)], "doc_id int, lang string, leaf string")
    built = manifest.with_witnesses(docs, "lang", "doc_id")
    assert len(built.columns) == 6
    other = F.when(F.col("doc_id") % 5 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    assert {r["doc_id"] for r in built.where(manifest.folded(other) != F.col("root")).collect()} == {0, 5, 10, 15}
    assert manifest.with_witnesses(docs.limit(0), "lang", "doc_id").collect() == []
