"""Substring dedup by content-defined chunks.

A gear hash rolls over the bytes of every text and ends a chunk wherever its top bits
are zero. Where a chunk ends depends on the last few bytes alone, so a passage is cut
the same way in every text, whatever was inserted before it. Texts are compared by the
digests of stretches: neighbouring chunks that together have just MIN_WORDS words. A
single chunk is a common phrase at most, a stretch is a passage of its own. A run of
neighbouring stretches that the same other document holds is a repeated passage.

The digests are aggregated with map-side combining to the smallest and the largest ID
that holds them, so a passage in a third of all texts is no large group. The repeated
digests are stored before the join back, which then has a shuffle of its own on both
sides; that lets adaptive execution split the rows of a frequent digest.

A run ends at the last boundary inside the passage, so MIN_WORDS is well below the
length of the passages to be found (see there).

Defined results: a NULL or empty text has no stretches; a passage that repeats within one
document only, or in rows of the same ID, is not reported; rows without an ID take no
part; a word repeated many times in a row may hold no boundary and is then compared as
one chunk with all of it; passages with different first holders may overlap; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrefspark.llm.documents import read_table
from xrefspark.session import checkpoint_root

#: Words of a stretch, and so of the shortest passage reported. A passage lacks the part
#: of a chunk at both of its ends, some five words each on average, so that 20
#: finds nearly all passages of 50 words (by the exponential lengths of chunks, 98%;
#: 99.7% of those of 60) and most of 30.
MIN_WORDS = 20
#: A chunk ends where these bits of the hash are zero: every 32 bytes on average.
MASK = np.uint16(0xF800)
#: Random 16-bit number of each byte. A 16-bit hash forgets a byte after 16 steps.
GEAR = np.random.default_rng(5).integers(0, 1 << 16, 256, dtype=np.uint16)

STRETCHES = (
    "doc_id bigint, digests array<bigint>, starts array<int>, stops array<int>, "
    "first_words array<int>, last_words array<int>"
)


def boundaries(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a text's bytes; the last one is its length.

    The gear hash ``h = (h << 1) + GEAR[byte]`` of all places at once: each step doubles
    the number of bytes that are summed up.
    """
    h = GEAR[data]
    for span in (1, 2, 4, 8):
        shifted = h[:-span] << np.uint16(span)
        h[span:] += shifted
    ends = np.flatnonzero((h & MASK) == 0) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def stretches(text: str, min_words: int = MIN_WORDS) -> tuple[list[int], *tuple[np.ndarray, ...]]:
    """Digest, start, stop (in characters), words before and words up to the end, for each
    stretch of a text that isn't empty.

    These are the shortest stretches from each chunk on and those back from each chunk, in
    order, so that a run of them reaches from the first shared chunk to the last. A word
    cut by the start counts as one, so which chunks make a stretch depends on them alone.
    """
    from xxhash import xxh64_intdigest

    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    ends = boundaries(data)
    starts = np.concatenate([[0], ends[:-1]])
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begun = np.cumsum(~blank & np.concatenate([[True], blank[:-1]]), dtype=np.int32)
    before, until = begun[starts] - ~blank[starts], begun[ends - 1]
    n, every = len(ends), np.arange(len(ends))
    last = np.maximum(np.searchsorted(until, before + min_words), every)
    first = np.minimum(np.searchsorted(before, until - min_words, "right") - 1, every)
    forward, back = every[last < n] * n + last[last < n], first[first >= 0] * n + every[first >= 0]
    i, j = np.divmod(np.unique(np.concatenate([forward, back])), n)
    digests = [xxh64_intdigest(raw[a:b]) for a, b in zip(starts[i].tolist(), ends[j].tolist())]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]).astype(np.int32)
    return digests, characters[starts[i]], characters[ends[j]], before[i].astype(np.int32), until[j]


def _pair(high: Column | str, low: Column | str) -> Column:
    """Two numbers from 0 to 2**31 - 1 in one."""
    high, low = (F.col(c) if isinstance(c, str) else c for c in (high, low))
    return F.shiftleft(high.cast("bigint"), 32).bitwiseOR(low.cast("bigint"))


def _high(pair: str) -> Column:
    return F.shiftright(pair, 32)


def _low(pair: str) -> Column:
    return F.col(pair).bitwiseAND(0xFFFFFFFF)


def all_stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per stretch, as narrow as can be, since they are many and get shuffled.

    These are ``doc_id``, ``digest`` and pairs of numbers: the place among the text's
    stretches and the first character; the length and the words before; a mark of the
    row, which tells rows of one ID apart, and the words in it.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                digests, *places = zip(*(stretches(t.as_py(), min_words) for t in batch.column("text")))
                offsets = np.cumsum([0, *map(len, digests)]).astype(np.int32)
                flat = np.fromiter((d for ds in digests for d in ds), np.uint64, offsets[-1]).view(np.int64)
                lists = [pa.ListArray.from_arrays(offsets, v) for v in (flat, *map(np.concatenate, places))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *lists], [c.split()[0] for c in STRETCHES.split(", ")]
                )

    cut = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .where(F.col("doc_id").isNotNull() & (F.col("text") != ""))
        .mapInArrow(rows, STRETCHES)
        .withColumn("row", F.monotonically_increasing_id())
    )
    stretch = cut.select("*", F.posexplode("digests").alias("place", "digest")).withColumns(
        {c: F.get(f"{c}s", "place") for c in ("start", "stop", "first_word", "last_word")}
    )
    return stretch.select(
        "doc_id",
        "digest",
        _pair("place", "start").alias("place_start"),
        _pair(F.col("stop") - F.col("start"), "first_word").alias("length_word"),
        _pair(F.hash("row").bitwiseAND(0x7FFFFFFF), F.col("last_word") - F.col("first_word")).alias("copy_words"),
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` that other documents hold too.

    ``start`` and ``stop`` are character positions, ``first_doc_id`` the smallest ID that
    holds the passage, stretch by stretch: to keep one copy, cut the passage out of all
    other documents. Where the first holder changes, a new passage begins.
    """
    checkpoint_root(docs.sparkSession)
    cut = all_stretches(docs, min_words)
    shared = (
        cut.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
        .where(F.col("first_doc_id") < F.col("last"))
        .drop("last")
        .checkpoint()
    )
    of_holder = Window.partitionBy("doc_id", "copy", "first_doc_id").orderBy("place")
    found = cut.join(shared, "digest").select(
        "doc_id",
        "first_doc_id",
        _high("copy_words").alias("copy"),
        _high("place_start").alias("place"),
        _low("place_start").alias("start"),
        (_low("place_start") + _high("length_word")).alias("stop"),
        _low("length_word").alias("first_word"),
        (_low("length_word") + _low("copy_words")).alias("last_word"),
    )
    return (
        found.withColumn("run", F.col("place") - F.row_number().over(of_holder))
        .groupBy("doc_id", "copy", "first_doc_id", "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("stop").cast("int").alias("stop"),
            (F.max("last_word") - F.min("first_word")).alias("n_words"),
        )
        .select("doc_id", "start", "stop", "n_words", "first_doc_id")
    )


def substring_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long passages that several documents share, to be kept once in training data."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
