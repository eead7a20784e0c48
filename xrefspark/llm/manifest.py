"""A Merkle manifest: one hash for a whole dataset, and a witness for each of its rows.

Every row is a leaf. The leaves of a group (a language) form a tree, and the roots of the
groups form the tree above them, whose root stands for the dataset. A row's witness is
the list of hashes beside its path to that root. Whoever has the root can check a single
row with it, without the other rows.

Witnesses grow while leaves are appended. An open subtree keeps the witnesses of its
leaves as far as they go; once its sibling is complete, each side's hash is attached to the
witnesses of the other, and both are one subtree. A task appends one aligned block of
4096 leaves that way. The roots of the blocks are then appended in turn as the leaves
of the level above, block by block, until one node is left. So no task sees more than
one block, however large a group is, and a block's rows get the rest of their witnesses
by a join on the block.

A node is the SHA-256 of its children's hex digests, joined; a last node without a sibling
is hashed alone.

Defined results: a NULL field counts as ``-`` and differs from an empty one; rows without
a group form one of their own, which comes first; rows with equal IDs are ordered by their
hashes, so repeated rows have a leaf each; rows without an ID come first in their group;
texts of any length become one hash; an empty table has no rows and no root; further
columns are carried along, but for the names that the manifest adds.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xrefspark.llm.documents import read_table
from xrefspark.session import checkpoint_root, shuffle_partitions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Height of the subtree that a task builds: it appends 2**HEIGHT leaves, one aligned block.
HEIGHT = 12

#: What stands before and after a node when it is hashed, from the leaf up.
STEPS = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in ("before", "after")]))


def leaf_hash(*fields: Column | str) -> Column:
    """Hash of a row's fields, each written with its length in bytes, so that no two rows look alike."""

    def written(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def node_hash(*children: bytes) -> bytes:
    return sha256(b"".join(children)).hexdigest().encode()


def append_all(leaves: list[bytes], height: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Append ``leaves`` to an empty subtree and close it at ``height``.

    Returns its root and, for each leaf and level, what was attached before and after it.
    """
    before, after = np.zeros((2, len(leaves), height), "S64")
    open_subtrees: list[tuple[int, int, bytes]] = []

    def complete(level: int, start: int, node: bytes, stop: int) -> tuple[int, int, bytes]:
        """Join the subtree with open siblings as long as there is one of its height."""
        while open_subtrees and open_subtrees[-1][0] == level:
            _, first, left = open_subtrees.pop()
            after[first:start, level] = node
            before[start:stop, level] = left
            level, start, node = level + 1, first, node_hash(left, node)
        return level, start, node

    for at, leaf in enumerate(leaves):
        open_subtrees.append(complete(0, at, leaf, at + 1))
    level, start, node = open_subtrees.pop()
    while level < height:
        level, start, node = complete(level + 1, start, node_hash(node), len(leaves))
    return node, before, after


def grow(block: pa.Table, most: int) -> pa.Table:
    """The block's nodes with the part of their witnesses that lies inside it, and its root.

    A block is ``most`` levels high, but for a tree that fits in one.
    """
    block = block.sort_by("position")
    height = min(most, (block["size"][0].as_py() - 1).bit_length())
    root, before, after = append_all([d.encode() for d in block["digest"].to_pylist()], height)
    sides = [pa.array(side.ravel()).cast(pa.string()) for side in (before, after)]
    offsets = np.arange(len(block) + 1, dtype=np.int32) * height
    steps = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"]))
    roots = pa.array([root.decode()] * len(block))
    return block.append_column("steps", steps).append_column("block_root", roots)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, from 0 in each ``tree`` by ``order``, and ``size``, the tree's number of nodes.

    The nodes are put in ranges, counted per range and tree, and moved by the counts of the
    ranges before. A range holds part of a large tree only.
    """
    ranged = (
        nodes.repartitionByRange(shuffle_partitions(nodes.sparkSession), "tree", *order)
        .sortWithinPartitions("tree", *order)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row"))
        .checkpoint()
    )
    in_tree = Window.partitionBy("_tree")
    parts = (
        ranged.groupBy(F.col("tree").alias("_tree"), F.col("_range").alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
        .withColumn("_before", F.sum("_n").over(in_tree.orderBy("_part")) - F.col("_n"))
        .withColumn("size", F.sum("_n").over(in_tree))
    )
    return (
        ranged.join(parts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_part")))
        .withColumn("position", F.col("_before") + F.col("_row") - F.col("_first"))
        .drop("_range", "_row", "_tree", "_part", "_n", "_first", "_before")
    )


def _witnessed(nodes: DataFrame, largest: int, height: int, above_groups: bool = False) -> DataFrame:
    """Add ``steps``, ``subroot`` and ``root`` to (tree, position, size, digest, ...).

    ``largest`` is the size of the largest tree.
    """
    size = 1 << height
    block = F.floor(F.col("position") / size)
    schema = T.StructType([*nodes.schema, T.StructField("steps", STEPS), T.StructField("block_root", T.StringType())])
    grown = nodes.groupBy("tree", block.alias("block")).applyInArrow(lambda t: grow(t, height), schema).checkpoint()
    roots = grown.where(F.col("position") % size == 0).select(
        "tree",
        block.alias("position"),
        F.ceil(F.col("size") / size).alias("size"),
        F.col("block_root").alias("digest"),
    )
    if largest > size:
        above = _witnessed(roots, -(-largest // size), height, above_groups)
    elif above_groups:
        return grown.withColumn("subroot", F.col("block_root")).withColumnRenamed("block_root", "root")
    else:
        groups = _placed(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest"), "group")
        above = _witnessed(groups, groups.count(), height, True).select(
            F.col("group").alias("tree"), F.lit(0).alias("position"), "steps", F.col("digest").alias("subroot"), "root"
        )
    above = above.select(
        F.col("tree").alias("_tree"), F.col("position").alias("_block"), F.col("steps").alias("_steps"), "subroot", "root"
    )
    return grown.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (block == F.col("_block"))).select(
        *nodes.columns, F.concat("steps", "_steps").alias("steps"), "subroot", "root"
    )


def with_witnesses(leaves: DataFrame, group: str, order: str, height: int = HEIGHT) -> DataFrame:
    """Add ``steps``, ``subroot`` and ``root`` to ``leaves``, which hold a row's hash in ``leaf``.

    The leaves of each ``group`` ascend by ``order``; the groups ascend by their names.
    """
    checkpoint_root(leaves.sparkSession)
    # Stored before they are put in ranges, which reads them twice. The row breaks ties, so
    # that repeated rows needn't share a range.
    nodes = leaves.select(
        F.col(group).alias("tree"),
        F.col(order).alias("key"),
        F.col("leaf").alias("digest"),
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").alias("_leaf"),
    ).checkpoint()
    placed = _placed(nodes, "key", "digest", "row").drop("key", "row")
    largest = placed.agg(F.max("size")).first()[0] or 0
    return _witnessed(placed, largest, height).select("_leaf.*", "steps", "subroot", "root")


def folded(leaf: Column | str, steps: Column | str = "steps") -> Column:
    """The root that follows from a leaf and its witness: the dataset's own one, if the row is unchanged."""
    return F.aggregate(
        steps,
        F.col(leaf) if isinstance(leaf, str) else leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def siblings(steps: Column | str = "steps") -> Column:
    """The hashes of a witness from the leaf up, joined."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, lang, leaf, steps, subroot, root) of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return with_witnesses(docs.select("doc_id", "lang", leaf_hash(*FIELDS).alias("leaf")), "lang", "doc_id")
