"""MinHash near duplicates by a multi-index join of short signatures.

Each text is a set of word shingles. For each of SYMBOLS * CHUNKS hash functions the
smallest hash over the set leaves one byte, and two texts agree in a byte about as often
as their sets overlap. The signature is split into chunks. Two signatures that
differ in at most ``2 * CHUNKS - 1`` bytes have a chunk with one differing byte or none. So
each chunk is a key in SYMBOLS forms, each with another byte left out, and all such pairs
share a key. Pairs that differ more are found if their errors cluster: of texts that
overlap by just 0.8, two in 10,000 are missed.

All texts with a key in common also share its smallest one, their leader. So texts are
gathered by leader, once however many keys they share, and a task compares them: by
signature first, then by their full sets. It returns who hangs together, not the pairs.
A leader with very much text is split in parts, which are compared with the leader and
within themselves first. Only where they don't end up in one group are parts compared
with each other.

Texts with equal sets are one from the start, so thousands of copies cost no more than one.

Defined results: a NULL or wordless text has no shingles and is a group of its own; so is a
row without an ID, whose group has no name; repeated rows share their group; a text of
one word is one shingle; a very long text is compared whole; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.llm.documents import LOWER, read_table
from xrefspark.operators.graph import node_labels
from xrefspark.operators.skew import split_join
from xrefspark.session import checkpoint_root

SHINGLE_WORDS = 2
#: Texts are linked if their sets overlap by so many percent of their union.
SIMILAR = 80
CHUNKS, SYMBOLS = 10, 7
#: Signatures that differ in more bytes aren't compared by their sets. At an overlap of 0.8
#: they differ in 14 of 70 on average, and in more than 30 once in 100,000 times.
MAX_DIFFERENCE = 30
#: Shingles that a task compares at once; each text counts for TEXT_COST more.
PART_SHINGLES = 1_000_000
TEXT_COST = 250

_RANDOM = np.random.default_rng(8).integers(0, 1 << 64, (2, CHUNKS * SYMBOLS), np.uint64)
_FACTORS, _FLIPS = _RANDOM[0] | np.uint64(1), _RANDOM[1]
#: For each chunk and byte left out: a number of its own in the top byte.
_FORMS = np.arange(CHUNKS * SYMBOLS, dtype=np.uint64).reshape(CHUNKS, SYMBOLS) << np.uint64(56)
_MASKS = ~(np.uint64(255) << np.arange(0, 8 * SYMBOLS, 8, dtype=np.uint64))

MARKS = "doc_id bigint, n_shingles bigint, node bigint, signature binary"


def shingles(text: str | None, words_in_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()
    if len(words) > words_in_shingle:
        found = map(b" ".join, zip(*(words[i:] for i in range(words_in_shingle))))
    else:
        found = [b" ".join(words)] if words else []
    return np.unique(np.fromiter(map(xxh64_intdigest, found), np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """One byte of the smallest hash for each hash function."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for at in range(0, len(hashes), 4096):
        mixed = (hashes[at : at + 4096, None] ^ _FLIPS) * _FACTORS
        least = np.minimum(least, mixed.min(axis=0))
    return (least >> np.uint64(24)).astype(np.uint8)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """All keys of each signature: every chunk with every byte left out in turn."""
    chunks = np.zeros((len(signatures), CHUNKS, 8), np.uint8)
    chunks[:, :, :SYMBOLS] = signatures.reshape(-1, CHUNKS, SYMBOLS)
    return ((chunks.view("<u8") & _MASKS) | _FORMS).reshape(len(signatures), -1)


def _matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(signatures), -1)


def with_signatures(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, node, signature) of every row; ``node`` is a hash of the set, NULL for an empty one."""
    from xxhash import xxh3_64_intdigest

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signatures = [], [], []
            for text in batch.column("text"):
                hashes = shingles(text.as_py(), words_in_shingle)
                sizes.append(len(hashes))
                nodes.append(xxh3_64_intdigest(hashes) - (1 << 63) if len(hashes) else None)
                signatures.append(signature(hashes).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (sizes, nodes, signatures), (pa.int64(), pa.int64(), pa.binary()))],
                [c.split()[0] for c in MARKS.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(rows, MARKS)


def by_leader(sets: DataFrame) -> DataFrame:
    """(leader, node): each text under the smallest node of every key that it shares with others."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = index_keys(_matrix(batch.column("signature")))
                nodes = np.repeat(batch.column("node").to_numpy(), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), pa.array(nodes)], ["key", "node"])

    keyed = sets.select("node", "signature").mapInArrow(keys, "key bigint, node bigint")
    # Stored, so that the join has a shuffle of its own on both sides and can split hot keys.
    shared = (
        keyed.groupBy("key")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .where(F.col("leader") < F.col("last"))
        .select("key", "leader")
        .checkpoint()
    )
    return keyed.join(shared, "key").select("leader", "node").distinct()


def linked(nodes: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, sides: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The first place that each text hangs together with, directly or not.

    Texts with equal ``labels`` are known to; texts on the same side, unless it is -1, needn't be compared.
    """
    _, first, groups = np.unique(labels, return_index=True, return_inverse=True)
    root = first[groups].tolist()

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    sizes = np.array([len(s) for s in sets])
    everything, places = np.unique(np.concatenate(sets), return_inverse=True)
    local = np.split(places, np.cumsum(sizes)[:-1])
    held = np.zeros(len(everything), bool)
    for i in range(len(nodes) - 1):
        rest = slice(i + 1, None)
        near = np.count_nonzero(signatures[rest] != signatures[i], axis=1) <= MAX_DIFFERENCE
        near &= (sides[rest] != sides[i]) | (sides[i] < 0)
        held[local[i]] = True
        for j in (np.flatnonzero(near) + i + 1).tolist():
            a, b = find(i), find(j)
            if a == b:
                continue
            both = np.count_nonzero(held[local[j]])
            if 100 * both >= SIMILAR * (sizes[i] + sizes[j] - both):
                root[max(a, b)] = min(a, b)
        held[local[i]] = False
    return np.array([find(i) for i in range(len(nodes))])


def _compare(cells: DataFrame, docs: DataFrame, words_in_shingle: int) -> DataFrame:
    """(node, object_key): texts and the smallest one that a task found them linked to.

    ``cells`` has (leader, first, second, node, side, label, doc_id, signature): the texts to
    compare in a task, and the document to read each from.
    """
    from xxhash import xxh3_64_intdigest

    def links(cell: pa.Table) -> pa.Table:
        nodes, at = np.unique(cell["node"].to_numpy(), return_index=True)
        by_node: dict[int, np.ndarray] = {}
        for node, text in zip(cell["node"].to_pylist(), cell["text"]):
            if node not in by_node:
                hashes = shingles(text.as_py(), words_in_shingle)
                # Another text can have the same ID.
                if len(hashes) and xxh3_64_intdigest(hashes) - (1 << 63) == node:
                    by_node[node] = hashes
        signatures = _matrix(cell["signature"].take(at))
        sides, labels = (cell[c].to_numpy()[at] for c in ("side", "label"))
        root = linked(nodes, [by_node[n] for n in nodes.tolist()], signatures, sides, labels)
        some = np.isin(root, root[root != np.arange(len(root))])
        return pa.table({"node": nodes[some], "object_key": nodes[root[some]]})

    return (
        cells.join(docs.select("doc_id", "text"), "doc_id")
        .groupBy("leader", "first", "second")
        .applyInArrow(links, "node bigint, object_key bigint")
    )


def links(sets: DataFrame, docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(node, object_key) for all texts of ``sets`` that are linked with others."""
    members = by_leader(sets).join(sets, "node")
    cost = F.sum(F.col("n_shingles") + TEXT_COST)
    parts = members.groupBy("leader").agg(F.ceil(cost / PART_SHINGLES).cast("int").alias("parts")).checkpoint()
    some = F.pmod(F.xxhash64("node"), "parts").cast("int")
    # The leader is in every part.
    own = F.when(F.col("node") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(some))
    members = members.join(parts, "leader").checkpoint()
    columns = ["leader", "node", "doc_id", "signature"]
    within = members.select(*columns, F.explode(own).alias("first"), F.lit(-1).alias("side"), F.col("node").alias("label"))
    found = _compare(within.withColumn("second", F.col("first")), docs, words_in_shingle).checkpoint()
    split = members.where(F.col("parts") > 1)
    if split.isEmpty():
        return found
    labels, _ = node_labels(found)
    split = split.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = split.groupBy("leader").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("side"))
    across = (
        split.join(apart, "leader", "left_semi")
        .withColumn("side", some)
        .select(*columns, "side", "label", F.explode(others).alias("other"))
        .select("*", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"))
    )
    return found.unionByName(_compare(across, docs, words_in_shingle))


def components(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row; the component is the smallest ``doc_id`` reachable by links."""
    checkpoint_root(docs.sparkSession)
    marked = with_signatures(docs, words_in_shingle).checkpoint()
    alone = F.col("doc_id").isNull() | F.col("node").isNull()
    sets = (
        marked.where(~alone)
        .groupBy("node", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    nodes, _ = node_labels(links(sets.drop("n"), docs, words_in_shingle))
    labelled = sets.join(nodes, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("members"))
    named = split_join(labelled.select("node", "n", "label"), groups, ["label"], "members")
    grouped = split_join(marked.where(~alone), named.select("node", "n", "component_id"), ["node"], "n")
    columns = ["doc_id", "n_shingles", "component_id"]
    return grouped.select(*columns).unionByName(marked.where(alone).withColumn("component_id", F.col("doc_id")).select(*columns))


def minhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return components(read_table(spark, tables_dir, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
