"""Fill-in-middle texts against plain string slicing."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from xrefspark.llm import infilling

#: Made up for the test: code points of one to four bytes, marks, NULLs, odd lengths.
ALPHABET = "ab \n<é߿ࠀ€￿😀\U0010ffff\x00"


def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(40))) for _ in range(300)]
    return [None, "", "a", "😀", "has <S> inside", "<M", "é" * 100_000, "word " * 50_000, *made]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ends_of_code_points_are_counted_and_found():
    for text in texts()[1:]:
        data = text.encode()
        units = infilling.UnitEnds(np.frombuffer(data, np.uint8))
        places = np.cumsum([0, *(len(c.encode()) for c in text)])
        assert np.array_equal(units.find(np.arange(len(text) + 1)), places)
        assert np.array_equal(units.count(places), np.arange(len(text) + 1))


def test_slices_of_a_batch_are_cut_alike():
    batch = pa.array([t or "" for t in texts()])
    draws = np.arange(len(batch)) * 7919, np.arange(len(batch)) * 104729
    whole = infilling.cut_texts(batch, *draws)
    assert infilling.cut_texts(batch[9:77], *(d[9:77] for d in draws)).equals(whole[9:77])
    assert all("".join(cut["parts"]) == text for cut, text in zip(whole.to_pylist(), batch.to_pylist()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("infilling"))
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(texts())] + [(9, texts()[9], None, None, None), (None, "no id", "en", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, output string, _text string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_texts_match_plain_slicing(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = infilling.rearranged(docs).selectExpr("_doc.doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "_doc.text").collect()
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert len(got) == docs.count()
    for r in got:
        assert tuple(r)[:6] == expected(r["doc_id"], r["text"])


def test_the_text_is_rebuilt_and_other_columns_stay(spark, folder):
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    source = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in infilling.infilling_texts(spark, folder).collect():
        assert r["restored_sha256"] == sha(source[r["doc_id"]])
        assert r["output_sha256"] == sha(expected(r["doc_id"], source[r["doc_id"]])[5])
    changed = infilling.rearrange(docs)
    assert changed.schema.names == docs.schema.names
    assert {r["output"] for r in changed.collect()} == {"x", None}
    assert infilling.rearrange(docs.limit(0)).collect() == []
