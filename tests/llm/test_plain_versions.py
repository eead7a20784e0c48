"""The fixed columns of the text operators against plain Python, and texts of extreme size."""

import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from xrefspark.llm import chunk_dedup, licenses, mixing, quality_rules, secret_scan, simhash, subword_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_texts():
    """Made up for the tests: odd characters, repeated lines and windows, licence notices."""
    rng = random.Random(7)
    pool = "The the Ünder licence under MIT mit license apache version 2 cc by nc a É # $5 x|y <b> one two ! İ word".split(" ")
    texts = [None, "", "\n \n", "MIT", "cc-by-nc by nc", "Under the MIT License, under the mit license."]
    for _ in range(60):
        lines = [" ".join(rng.choice(pool) for _ in range(rng.randrange(12))) for _ in range(rng.randrange(1, 9))]
        texts.append(rng.choice(["\n", "\r\n", "\x0b\n "]).join(lines + rng.sample(lines, len(lines) // 2)))
    return texts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plain"))
    rows = [(i, t, "en", "s") for i, t in enumerate(made_texts())]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def test_licence_phrases_match_a_search_word_by_word(spark, tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in licenses.license_scan(spark, tables).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(made_texts()[r["doc_id"]]))
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in found]
        assert (r["n_words"], r["n_base"]) == (len(words), len(found))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_many_licence_tags_take_linear_time():
    names = ["MIT", "Apache-2.0", "GPL-3.0-only"]
    text = " ".join(f"x SPDX-License-Identifier: {names[i % 3]}\n" for i in range(100_000))
    began = time.time()
    found = licenses.scan_text(text)
    assert time.time() - began < 30
    assert found[5] == "apache-2,gpl-3,mit"
    assert found[7].split("; ") == [names[i % 3] for i in range(100_000)]


def test_quality_counts_match_plain_counts(spark, tables):
    for r in quality_rules.quality_rules(spark, tables).collect():
        text = made_texts()[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(r)[1:6] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_clean_texts_of_any_language_and_case_are_kept(spark, tmp_path):
    polish = "Wczoraj wieczorem poszliśmy nad rzekę, gdzie stary młynarz opowiadał dzieciom długie historie o wodnikach"
    english = "The old miller sat by the river and told the children long stories of the spirits that live in it"
    rows = [
        (1, f"{polish}. {polish[::-1]}", "pl"),
        (2, f"{english}. {english[::-1]}".upper(), "en"),
        (3, f"{polish}. {polish[::-1]}", None),
        (4, " ".join(f"kx{i} qzr{i}" for i in range(40)), "en"),
    ]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_rules(spark, str(tmp_path)).collect()}
    assert kept == {1: True, 2: True, 3: True, 4: False}


def test_fingerprints_match_counting_bits(spark, tables):
    for r in simhash.simhash_components(spark, tables).collect():
        words = WORD.findall(lower(made_texts()[r["doc_id"]]))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r["fingerprint"] == f"{bits:016x}"


def test_word_scores_match_plain_counts(spark, tables):
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in enumerate(made_texts())}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, found in tokens.items() if not held_out[i] for t in found)
    total = sum(counts.values())
    for r in subword_model.text_scores(spark, tables).collect():
        found = tokens[r["doc_id"]]
        score = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out[r["doc_id"]], len(found), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in found)
        assert math.isclose(r["base_score"], score, rel_tol=1e-9)


def shares(sizes):
    """Targets of sources in order of their names: shared by weight, none above three times its size."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sizes)}
    targets, left, rest = {}, set(sizes), sum(sizes.values())
    while left:
        level = rest / sum(weights[s] for s in left)
        full = {s for s in left if level * weights[s] > 3 * sizes[s]}
        for s in full or left:
            targets[s] = 3 * sizes[s] if full else level * weights[s]
        rest -= sum(targets[s] for s in full)
        left = left - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [(1003, 401), (502, 903), (101, 323), (700, 700, 40, 9), (5, 1000)])
def test_every_source_meets_its_target(spark, tmp_path, sizes):
    """Among them targets just below one, two and three times the size of a source."""
    sizes = {f"s{i}": n for i, n in enumerate(sizes)}
    rows = [(f"{s}", " ".join(["w"] * min(9, n - at))) for s, n in sizes.items() for at in range(0, n, 9)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.source_mix(spark, str(tmp_path)).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
        assert math.isclose(r["target"], shares(sizes)[r["source"]], rel_tol=1e-9)
    for source, target in shares(sizes).items():
        assert abs(taken[source] - target) <= 1


def test_unfinished_key_blocks_of_any_length_are_scanned(spark):
    # Made up for the test: no real keys.
    header = "-----BEGIN RSA PRIVATE KEY-----"
    block = "\n".join(["QUJD" * 16] * 20_000)
    texts = [header + "\n" * 200_000, f"{header}\n{block}\nthe end", "-----BEGIN " + "A " * 100_000, f"{header} {block} -----END RSA PRIVATE KEY----- x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = docs.select("doc_id", F.expr("char_length(text)").alias("n"), secret_scan.candidates(F.col("text")).alias("spans")).collect()
    key = [k.name for k in secret_scan.KINDS].index("private_key")
    ends = {r["doc_id"]: [s["stop"] for s in r["spans"] if s["kind"] == key] for r in got}
    assert ends == {0: [len(header)], 1: [len(header) + 1 + len(block)], 2: [], 3: [len(texts[3]) - 2]}


def test_repositories_count_beside_owners(spark):
    held = [("team", 9, f"o{i}", "r") for i in range(3)] + [("sample", 9, f"o{i % 3}", f"r{i}") for i in range(4)] + [("own", 9, "o", f"r{i}") for i in range(9)]
    got = secret_scan.ownership(spark.createDataFrame(held, "hash string, characters int, owner string, repository string"))
    assert {r["hash"]: (r["verdict"], r["n_owners"], r["n_repositories"]) for r in got.collect()} == {
        "team": ("live", 3, 3), "sample": ("example", 3, 4), "own": ("live", 1, 9)
    }


def test_shared_passages_match_comparing_all_windows(spark):
    """Every shared stretch of 50 words is found, nothing that isn't shared is, whatever stands beside."""
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passages = [words(60) for _ in range(8)]
    texts = [" ".join([words(rng.randrange(60)), *rng.sample(passages, rng.randrange(3)), words(rng.randrange(1, 60))]) for _ in range(40)]
    rows = [*enumerate(texts), (0, texts[0]), (3, "another text of this ID " + words(50)), (90, None), (91, ""), (None, texts[1])]
    holders = defaultdict(set)
    for i, text in rows:
        found = (text or "").split()
        for k in range(len(found) - 19):
            holders[tuple(found[k : k + 20])].add(i)
    got = defaultdict(list)
    for r in chunk_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect():
        got[r["doc_id"]].append(r)
        found = texts[r["doc_id"]][r["start"] : r["stop"]].split()
        assert abs(len(found) - r["n_words"]) <= 1
        assert all(len(holders[tuple(found[k : k + 20])] - {None}) > 1 for k in range(1, len(found) - 20))
    for p in passages:
        holding = [i for i, t in enumerate(texts) if p in t]
        assert len(holding) < 2 or set(holding) <= set(got)
