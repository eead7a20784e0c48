"""MinHash groups against comparing every pair of texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from xrefspark.llm import minhash

SCHEMA = "doc_id bigint, text string, node string, label string, side string, n string, leader string"


def varied(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def rows():
    """Made-up texts: near copies at all distances, short ones, copies, NULLs, an ID with two texts."""
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "two words", "TWO words ", "word " * 3000]
    for length in (6, 12, 60, 300):
        for _ in range(4):
            base = [f"w{rng.randrange(500)}" for _ in range(length)]
            texts += [varied(base, rng, rng.randrange(1 + length // 6)) for _ in range(12)]
    texts += [texts[20]] * 5
    found = [(i * 7 % 1009, t, "x", None, "x", "x", "x") for i, t in enumerate(texts)]
    return found + [found[40], (None, texts[20], *["x"] * 5), (None, None, *[None] * 5), (found[30][0], "another text of this ID", *["x"] * 5)]


def shingle_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def expected(rows):
    sets = [shingle_set(r[1]) for r in rows]
    usable = [i for i, r in enumerate(rows) if r[0] is not None and sets[i]]
    root = list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, j in combinations(usable, 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    least = {}
    for i in usable:
        least[find(i)] = min(least.get(find(i), rows[i][0]), rows[i][0])
    return sorted(((r[0], len(s), least.get(find(i), r[0])) for i, (r, s) in enumerate(zip(rows, sets))), key=repr)


@pytest.mark.parametrize("part", [minhash.PART_SHINGLES, 2500])
def test_groups_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(minhash, "PART_SHINGLES", part)
    made = rows()
    docs = spark.createDataFrame(made, SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in minhash.components(docs).collect()), key=repr)
    assert got == expected(made)
    assert minhash.components(docs.limit(0)).collect() == []


def test_close_signatures_share_a_key():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 256, (500, minhash.CHUNKS * minhash.SYMBOLS), np.uint8)
    b = a.copy()
    for row in b:
        row[rng.choice(len(row), 2 * minhash.CHUNKS - 1, replace=False)] += 1
    assert all(set(x) & set(y) for x, y in zip(minhash.index_keys(a), minhash.index_keys(b)))
    assert not any(set(x) & set(y) for x, y in zip(minhash.index_keys(a), minhash.index_keys(a[::-1] + 1)))


def test_bytes_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 64, (200, 120), np.uint64)
    same = [np.mean(minhash.signature(h[:100]) == minhash.signature(h[20:])) for h in hashes]
    assert abs(np.mean(same) - 80 / 120) < 0.02
