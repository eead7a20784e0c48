"""Streaming jobs equal their batch versions, and a restart counts nothing twice."""

from pyspark.sql import functions as F

from xrefspark.plans import checks, reconciliation
from xrefspark.streaming import feed_streams, response_streams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_profile_equals_batch_and_survives_restart(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    state = str(tmp_path / "state")
    first = rows(feed_streams.stream_id_profile(spark, tables, state_dir=state))
    assert first == rows(reconciliation.id_profile(spark, tables))
    again = rows(feed_streams.stream_id_profile(spark, tables, state_dir=state))
    assert again == first


def test_stream_response_ids_equal_batch_extraction(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.01")
    state = str(tmp_path / "responses")
    streamed = rows(response_streams.stream_response_ids(spark, tables, state_dir=state))
    assert streamed == rows(checks.extract_xml_ids(spark, tables))
    assert response_streams.set_aside_responses(spark, state).count() == 0


def test_stream_first_seen_counts_copies(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    got = {r["ext_id"]: r["n_rows"] for r in feed_streams.stream_first_seen(spark, tables, str(tmp_path / "s")).collect()}
    feed = spark.read.parquet(f"{tables}/id_feed.parquet").groupBy("ext_id").agg(F.count("*").alias("n"))
    expected = {r["ext_id"]: r["n"] for r in feed.collect() if r["ext_id"] and not any(c in r["ext_id"] for c in "\t\n\r")}
    assert got == expected


def test_restart_resumes_without_loss_or_double_counting(spark, data_root, tmp_path):
    """Lines arrive as files over two runs sharing one checkpoint; the result equals the batch profile."""
    import shutil

    import pandas as pd

    source = data_root / "sf0.01"
    feed = pd.read_parquet(source / "id_feed.parquet")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for name in ("accession", "logical_db", "object_type"):
        shutil.copy(source / f"{name}.parquet", incoming / f"{name}.parquet")
    chunks = [feed.iloc[i::3] for i in range(3)]
    state = str(tmp_path / "state")

    def add(i):
        chunks[i].to_parquet(incoming / f"id_feed_{i}.parquet", index=False, coerce_timestamps="us")

    def streamed():
        counts = feed_streams.stream_spelling_counts_from(spark, f"{incoming}/id_feed_*.parquet", state)
        return sorted(tuple(r) for r in counts.collect())

    add(0)
    add(1)
    streamed()
    add(2)
    final = streamed()
    again = streamed()
    valid = feed[(feed.ext_id != "") & ~feed.ext_id.str.contains("\t|\n|\r")]
    expected = sorted((k, int(v)) for k, v in valid.groupby("ext_id").size().items())
    assert final == expected
    assert again == expected


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    """A table of several part files gives the same results as its single file."""
    source, tables = data_root / "sf0.001", tmp_path / "tables"
    for path in source.glob("*.parquet"):
        spark.read.parquet(str(path)).repartition(3).write.parquet(str(tables / path.name))
    for job in (
        feed_streams.stream_id_profile,
        feed_streams.stream_discrepancy_counts,
        feed_streams.stream_hourly_lines,
        feed_streams.stream_sliding_lines,
        feed_streams.stream_first_seen,
        response_streams.stream_response_ids,
        response_streams.stream_fetch_sessions,
    ):
        found = rows(job(spark, str(tables)))
        assert found and found == rows(job(spark, str(source)))


def test_fetch_sessions_end_after_their_last_fetch(spark):
    """Made-up fetch times: two fetches 10 minutes apart, then one an hour later."""
    from datetime import datetime

    at = [datetime(2026, 3, 2, 10, 0), datetime(2026, 3, 2, 10, 10), datetime(2026, 3, 2, 11, 10)]
    fetches = spark.createDataFrame(
        [(i, t, 200 if i else 500) for i, t in enumerate(at)], "doc_id bigint, fetched_at timestamp, http_status int"
    )
    assert rows(response_streams.fetch_sessions(fetches)) == [
        (at[0], datetime(2026, 3, 2, 10, 40), 2, 1),
        (at[2], datetime(2026, 3, 2, 11, 40), 1, 0),
    ]
