"""SimHash near duplicates, linked by a self-join of the binary trie of fingerprints.

Each text gets a 64-bit fingerprint from its word shingles; similar texts differ in few
bits. The sorted, distinct fingerprints are the leaves of a binary trie. To find all
pairs within the allowed distance, the join walks pairs of trie nodes from the top: it
adds up the bits in which the two paths differ and drops a pair of nodes once they
exceed the budget.

The trie is cut into blocks of equally many fingerprints, so a dense group of copies is
spread over many small blocks. Two blocks meet in a task only if fingerprints in them
could be close enough, and a task returns a spanning set of its links, not all pairs.
Links then grow into components by min-label rounds.

Defined results: a NULL, empty or wordless text has fingerprint 0 and is linked like any
other; a text of fewer words than a shingle is one shingle; repeated rows share their
component; rows with a NULL ID take part but never name a component, which is NULL if it
has no other row; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.llm.documents import LOWER, read_table, whole_row
from xrefspark.operators.graph import node_labels
from xrefspark.operators.skew import split_join
from xrefspark.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints in a block of the trie (160 KB).
BLOCK = 20_000
#: Pairs of leaves under two nodes from which on they are compared at once.
LEAF_PAIRS = 64
#: Copies of a block that a task hands on at a time.
SIDES = 32

_SIGN = np.uint64(1 << 63)


def fingerprint(text: str | None, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed number: a bit is 1 if over half the shingle hashes have it."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) > words_in_shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_in_shingle))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words_in_shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, fingerprint bigint"
    )


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) in two sorted arrays of distinct keys that differ in at most ``max_bits`` bits.

    ``nodes`` holds pairs of trie nodes, each node a range of places, with the bits by
    which their paths differ so far.
    """
    nodes = np.array([[0], [len(a)], [0], [len(b)], [0]], np.int64)
    found = [(np.array([], np.int64), np.array([], np.int64))]
    for bit in range(63, -2, -1):
        a0, a1, b0, b1, _ = nodes
        small = ((a1 - a0) * (b1 - b0) <= LEAF_PAIRS) | (bit < 0)
        n = ((a1 - a0) * (b1 - b0))[small]
        if n.size:
            pair = np.repeat(np.flatnonzero(small), n)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
            width = (b1 - b0)[pair]
            i, j = a0[pair] + k // width, b0[pair] + k % width
            near = np.bitwise_count(a[i] ^ b[j]) <= max_bits
            found.append((i[near], j[near]))
        nodes = nodes[:, ~small]
        if bit < 0 or not nodes.shape[1]:
            break
        a0, a1, b0, b1, differ = nodes
        # Within a node the keys with this bit set come last.
        ones_a, ones_b = (np.concatenate([[0], np.cumsum((x >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]) for x in (a, b))
        am, bm = a1 - (ones_a[a1] - ones_a[a0]), b1 - (ones_b[b1] - ones_b[b0])
        children = []
        for low_a, high_a, low_b, high_b, more in (
            (a0, am, b0, bm, 0),
            (am, a1, bm, b1, 0),
            (a0, am, bm, b1, 1),
            (am, a1, b0, bm, 1),
        ):
            alive = (low_a < high_a) & (low_b < high_b) & (differ + more <= max_bits)
            children.append(np.stack([low_a, high_a, low_b, high_b, differ + more])[:, alive])
        nodes = np.concatenate(children, axis=1)
    i, j = (np.concatenate(x) for x in zip(*found))
    return i, j


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest place that each of ``n`` places is linked to, directly or not."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if np.array_equal(low, root):
            return root
        root = low


def free_bits(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The bits that the keys from ``low`` to ``high`` needn't share: from the first in which these differ."""
    free = low ^ high
    for shift in (1, 2, 4, 8, 16, 32):
        free = free | (free >> np.uint64(shift))
    return free


def near_blocks(at: int, low: np.ndarray, free: np.ndarray, max_bits: int) -> np.ndarray:
    """Blocks that may hold keys close to those of block ``at``, itself included."""
    differ = (low[at] ^ low) & ~(free[at] | free)
    return np.flatnonzero(np.bitwise_count(differ) <= max_bits)


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, object_key): fingerprints and the smallest one that a task found them linked to.

    ``fingerprints`` holds each value once. Only the ends of the blocks reach the Spark
    driver, 16 bytes for BLOCK fingerprints, and every task; which blocks meet is found
    by the tasks.
    """
    spark = fingerprints.sparkSession
    checkpoint_root(spark)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column("fingerprint").to_numpy().view(np.uint64) ^ _SIGN for b in batches if b.num_rows]
        if parts:
            keys = np.sort(np.concatenate(parts))
            ends = [pa.array((keys[[at]] ^ _SIGN).view(np.int64)) for at in (0, -1)]
            yield pa.RecordBatch.from_arrays([*ends, pa.array([keys.tobytes()])], ["low", "high", "keys"])

    n_blocks = fingerprints.count() // BLOCK + 1
    blocks = (
        fingerprints.repartitionByRange(n_blocks, "fingerprint")
        .mapInArrow(packed, "low bigint, high bigint, keys binary")
        .checkpoint()
    )
    ends = blocks.select("low", "high").orderBy("low").toPandas()
    low, high = (ends[c].to_numpy(np.int64).view(np.uint64) ^ _SIGN for c in ("low", "high"))
    tops = spark.sparkContext.broadcast((low, free_bits(low, high)))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of every block for each block it has to meet."""
        low, free = tops.value
        for batch in batches:
            for start, keys in zip(batch.column("low").to_numpy().view(np.uint64) ^ _SIGN, batch.column("keys")):
                at = int(np.searchsorted(low, start))
                near = near_blocks(at, low, free, max_bits)
                for some in np.split(near, range(SIDES, len(near), SIDES)):
                    pair = [pa.array(f(some, at), pa.int32()) for f in (np.minimum, np.maximum)]
                    yield pa.RecordBatch.from_arrays([*pair, pa.array([keys.as_py()] * len(some))], ["first", "second", "keys"])

    def joined(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
        a, b = keys[0], keys[-1]
        i, j = close_pairs(a, b, max_bits)
        if len(keys) == 1:
            values = a
        else:
            values, j = np.concatenate([a, b]), j + len(a)
        apart = i != j
        root = spanning_links(i[apart], j[apart], len(values))
        linked = np.unique(np.concatenate([i[apart], j[apart]]))
        signed = (values ^ _SIGN).view(np.int64)
        return pa.table({"node": signed[linked], "object_key": signed[root[linked]]})

    return (
        blocks.select("low", "keys")
        .mapInArrow(sides, "first int, second int, keys binary")
        .groupBy("first", "second")
        .applyInArrow(joined, "node bigint, object_key bigint")
    )


def components(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable by links, to (doc_id, fingerprint).

    Rows with equal fingerprints meet as one, so the joins back to the rows are the only
    steps in which a large group of copies shares a key; they split hot keys.
    """
    checkpoint_root(marked.sparkSession)
    distinct = (
        marked.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    nodes, _ = node_labels(links(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    groups = labelled.groupBy("label").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("members"))
    named = split_join(labelled.select("fingerprint", "n", "label"), groups, ["label"], "members")
    return split_join(marked, named.select("fingerprint", "n", "component_id"), ["fingerprint"], "n").select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    checkpoint_root(spark)
    marked = with_fingerprints(read_table(spark, tables_dir, "documents")).checkpoint()
    return components(marked).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ID.

    A repeated row stays once. Rows that share an ID but not their text stand or go
    together, and rows without an ID all stay.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs).checkpoint()
    kept = components(marked).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    rows = whole_row(docs, "doc_id", F.xxhash64("text").alias("text_hash"))
    once = rows.join(kept, "doc_id").dropDuplicates(["doc_id", "text_hash"])
    return once.select("_doc.*").unionByName(docs.where(F.col("doc_id").isNull()))
