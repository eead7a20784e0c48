"""XML extraction and plain-text sources and sinks."""

import pandas as pd
import pytest

from xrefspark.sources import text

# Made-up responses for the tests: a DOCTYPE naming an unreachable DTD, an
# entity, padded and zero-led IDs, a repeat, and an ID outside the IdList.
GOOD = """<?xml version="1.0"?>
<!DOCTYPE Result SYSTEM "http://dtd.invalid/missing.dtd">
<Result>
  <IdList><Id>9</Id><Id> 10 </Id><Id>9</Id><Id>007</Id></IdList>
  <!-- a comment -->
  <Extra><Id>a&amp;b</Id></Extra>
</Result>"""
NO_IDS = "<Result><Count>0</Count><IdList/></Result>"
EMPTY_ID = "<Result><IdList><Id>1</Id><Id/></IdList></Result>"
MALFORMED = "<Result><IdList><Id>1</Id>"
HTML = "<html><body><h1>503</h1><p>try later<br></body></html>"


def responses(spark, rows):
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["doc_id", "http_status", "xml"]).assign(
            fetched_at=pd.Timestamp("2026-03-02", tz="UTC"), query_term=None
        )[["doc_id", "fetched_at", "http_status", "query_term", "xml"]],
        "doc_id BIGINT, fetched_at TIMESTAMP, http_status INT, query_term STRING, xml STRING",
    )


def test_lines_round_trip_across_files(spark, tmp_path):
    # Made-up lines: blank, spaces only, a tab, a carriage return, non-ASCII.
    values = ["b", "", "   ", "x\ty", "z\r", "ÄÖ１２", "a"] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k INT, v STRING").repartition(3)
    out = str(tmp_path / "lines")
    text.write_lines(df, "v", out, ["k"], max_lines_per_file=4)
    back = [r["line"] for r in text.read_lines(spark, out).orderBy("line_no").collect()]
    assert back == values
    numbers = sorted(r["line_no"] for r in text.read_lines(spark, out).collect())
    assert numbers == list(range(1, len(values) + 1))


def test_writing_replaces_earlier_output(spark, tmp_path):
    out = str(tmp_path / "ids")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k INT, ext_id STRING")
    text.write_id_list(first, out, ["k"])
    text.write_id_list(first.limit(1), out, ["k"])
    assert [r["ext_id"] for r in text.read_id_list(spark, out).collect()] == ["a"]


def test_line_breaks_are_refused_before_writing(spark, tmp_path):
    out = tmp_path / "ids"
    bad = spark.createDataFrame([(1, "a\nb")], "k INT, ext_id STRING")
    with pytest.raises(text.BadLineError):
        text.write_id_list(bad, str(out), ["k"])
    assert not out.exists()


def test_last_line_without_line_feed(spark, tmp_path):
    (tmp_path / "list").mkdir()
    (tmp_path / "list" / "part-00000.txt").write_text("1\n\n 2 \r\n3")
    got = [(r["line_no"], r["ext_id"]) for r in text.read_id_list(spark, str(tmp_path / "list")).orderBy("line_no").collect()]
    assert got == [(1, "1"), (2, ""), (3, " 2 \r"), (4, "3")]


def brute_ids(body):
    """IDs of one body with the standard-library DOM: each Id's first text node, in document order."""
    import re
    from xml.dom import minidom

    doc = minidom.parseString(re.sub(r"(?s)<!DOCTYPE(?:[^\[>]|\[.*?\])*>", "", body).encode("utf-8"))
    out = []
    for element in doc.getElementsByTagName("Id"):
        texts = [n for n in element.childNodes if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE)]
        out.append(texts[0].data)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_extraction_matches_a_dom_parse_of_the_saved_responses(spark, data_root, folder):
    from xrefspark.plans import checks, jobs

    tables = data_root / folder
    saved = pd.read_parquet(tables / "search_response.parquet")
    ok = saved[saved.http_status == 200]
    expected = sorted((int(d), i, e) for d, body in zip(ok.doc_id, ok.xml) for i, e in enumerate(brute_ids(body)))
    got = sorted(tuple(r) for r in checks.extract_xml_ids(spark, str(tables)).collect())
    assert got == expected
    stats = {r["doc_id"]: (r["n_ids"], r["n_distinct"], r["n_padded"]) for r in checks.response_page_stats(spark, str(tables)).collect()}
    for d, body in zip(ok.doc_id, ok.xml):
        ids = brute_ids(body)
        padded = sum(1 for e in ids if e[:1].isspace() or e[-1:].isspace())
        assert stats[int(d)] == (len(ids), len(set(ids)), padded)
    listed = [r["ext_id"] for r in jobs.fetch_feed_ids(spark, str(tables)).orderBy("line_no").collect()]
    assert listed == [e for _, _, e in expected]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_validation_and_feed_diff_match_brute_force(spark, data_root, folder):
    import collections
    from xml.parsers.expat import ExpatError

    from xrefspark.plans import checks

    tables = data_root / folder
    saved = pd.read_parquet(tables / "search_response.parquet")
    expected_problems = {}
    ids = []
    for d, status, body in zip(saved.doc_id, saved.http_status, saved.xml):
        if status != 200:
            expected_problems[int(d)] = "failed request"
            continue
        try:
            ids.extend(brute_ids(body))
        except ExpatError:
            expected_problems[int(d)] = "not well-formed"
        except IndexError:
            expected_problems[int(d)] = "empty Id"
    got = {r["doc_id"]: r["problem"] for r in checks.validate_responses(spark, str(tables)).collect()}
    assert got == expected_problems
    feed = pd.read_parquet(tables / "id_feed.parquet").ext_id
    feed = feed[(feed != "") & ~feed.str.contains("\t|\n|\r")]
    left, right = collections.Counter(ids), collections.Counter(feed)
    expected = sorted((k, left[k], right[k]) for k in set(left) | set(right) if left[k] != right[k])
    assert sorted(tuple(r) for r in checks.response_feed_diff(spark, str(tables)).collect()) == expected


def test_large_files_are_read_in_splits_and_numbered_in_order(spark, tmp_path):
    # Made-up lines of varying length, some blank, some with a carriage return.
    values = [("x" * (i % 7)) + str(i) + ("\r" if i % 11 == 0 else "") for i in range(2000)]
    values[5] = ""
    folder = tmp_path / "big"
    folder.mkdir()
    (folder / "part-00000.txt").write_text("\n".join(values[:1200]) + "\n")
    (folder / "part-00001.txt").write_text("\n".join(values[1200:]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = text.read_lines(spark, str(folder))
        assert df.rdd.getNumPartitions() > 4
        got = [(r["line_no"], r["line"]) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(values, start=1))


# Made-up response bodies and what is wrong with them.
AWKWARD_BODIES = [
    ("<?xml version='1.0'?><!DOCTYPE r PUBLIC \"-//x//a>b\" \"http://none.invalid/x.dtd\"><r><Id>1</Id></r>", None),
    ("<!DOCTYPE r [<!ENTITY a \"x]>y\"> <!-- it's -->]><r><Id>1</Id></r>", None),
    ("<?xml version='1.0' encoding='UTF-16'?><r><Id>1</Id></r>", None),
    ("<?xml version='1.0' encoding='GB2312'?><r><Id>1</Id></r>", None),
    ("<!DOCTYPE r SYSTEM 'x'><r>&nbsp;<Id>1</Id></r>", "not well-formed"),
    ("<r><Id>1</Id></r>more", "not well-formed"),
    ("<r><Id>1</Id></r><r/>", "not well-formed"),
    ("<r><Id>1</Id>", "not well-formed"),
    ("", "not well-formed"),
    (None, "not well-formed"),
    ("<r><Id/></r>", "empty Id"),
]
