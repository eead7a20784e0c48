"""Connected components of the bipartite ID-object graph.

Label propagation over the edge table: every object starts labelled with its
own key, every ID node with the smallest object it links to; each round an
object takes the smallest label of its IDs and an ID the smallest label of its
objects. From the fourth round on, an object also takes the label of the object
its label names (pointer jumping), so long chains collapse in a logarithmic
number of rounds. Labels only decrease, so the rounds stop when the sum of labels stops
changing (a scalar check, the only value brought to the Spark driver). Each round's
labels are checkpointed to the shared checkpoint folder, which keeps the lineage
short and lets a lost executor recompute one round only. A component's label is
its smallest object key.

A placeholder object, or an ID on very many objects, can hold a large share of
all edges. So the edges of every node and object are numbered into parts of
bounded size once, before the rounds, and a label is copied once per part
when it is joined to them; everything else is aggregation with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrefspark.operators.skew import hot_key_rows, split_join
from xrefspark.session import checkpoint_root


JUMP_AFTER_ROUNDS = 3


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)")).alias("s")).first()["s"]


def _jump(objects: DataFrame) -> DataFrame:
    """Pointer jumping: each object takes the label of the object its label names.

    A label is itself an object key of the same component, so replacing it by
    that object's label keeps it in the component and only lowers it; chains
    then collapse in a logarithmic number of rounds instead of one round per
    two hops. All objects of a large component name the same label, so that
    join splits hot labels out by their fan-in.
    """
    fan_in = objects.groupBy("label").agg(F.count(F.lit(1)).alias("fan_in"))
    parents = objects.select(F.col("object_key").alias("label"), F.col("label").alias("parent")).join(
        fan_in, "label"
    )
    jumped = split_join(objects, parents, ["label"], "fan_in", "left")
    return jumped.select("object_key", F.coalesce("parent", "label").alias("label"), "object_key_parts")


def _in_parts(edges: DataFrame, key: str, other: str) -> DataFrame:
    """``<key>_parts``, how many parts the edges of a key have, and ``<key>_part``, each edge's own.

    Only keys with several parts are broadcast, at most one for each per-task budget of edges.
    """
    budget = hot_key_rows(edges.sparkSession)
    sizes = edges.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / budget).cast("int").alias("several"))
    parts = F.coalesce("several", F.lit(1))
    return edges.join(F.broadcast(sizes.where(F.col("several") > 1)), key, "left").select(
        *edges.columns,
        parts.alias(f"{key}_parts"),
        F.pmod(F.xxhash64(other), parts).cast("int").alias(f"{key}_part"),
    )


def _least_labels(labelled_edges: DataFrame, key: str) -> DataFrame:
    parts = f"{key}_parts"
    return labelled_edges.groupBy(key).agg(F.min("label").alias("label"), F.max(parts).alias(parts))


def with_values(edges: DataFrame, rows: DataFrame, key: str, *values: str) -> DataFrame:
    """The edges of each ``key`` in ``rows``, which has it once, with the ``values`` of its row.

    ``rows`` also says in how many parts the key's edges are, as ``<key>_parts``.
    """
    part = F.explode(F.sequence(F.lit(0), F.col(f"{key}_parts") - 1))
    return edges.join(rows.select(key, *values, part.alias(f"{key}_part")), [key, f"{key}_part"])


def edges_in_parts(edges: DataFrame) -> DataFrame:
    """Distinct edges, those of every node and of every object numbered into parts of bounded size."""
    edges = edges.select("node", "object_key").distinct().checkpoint()
    return _in_parts(_in_parts(edges, "node", "object_key"), "object_key", "node").checkpoint()


def node_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, label) and (object_key, label) for every node and object with an edge."""
    checkpoint_root(edges.sparkSession)
    edges = edges_in_parts(edges)
    nodes = _least_labels(edges.withColumn("label", F.col("object_key")), "node").checkpoint()
    total = _label_sum(nodes)
    rounds = 0
    while True:
        objects = _least_labels(with_values(edges, nodes, "node", "label"), "object_key")
        # Shallow graphs settle in a couple of plain rounds; jumping starts only
        # when they have not, which is when chains are long.
        if rounds >= JUMP_AFTER_ROUNDS:
            objects = _jump(objects)
        rounds += 1
        nodes = _least_labels(with_values(edges, objects, "object_key", "label"), "node").checkpoint()
        new_total = _label_sum(nodes)
        if new_total == total:
            break
        total = new_total
    objects = _least_labels(with_values(edges, nodes, "node", "label"), "object_key")
    return nodes.select("node", "label"), objects.select("object_key", "label")


def components(edges: DataFrame, object_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-component stats and node labels.

    ``object_rows`` is (object_key, n_rows) for every object, including objects
    without edges, which form components of their own. Returns
    (component, n_ids, n_objects, n_rows) and (node, component).

    Only a node with several objects ties objects together, and most have one. So the
    rounds get just the edges of such nodes, each named by its smallest object: nodes with
    the same one are in one component anyway. Every other node follows its object.
    ``edges`` is read several times, which costs less than storing it.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.groupBy("node").agg(
        F.min("object_key").alias("first"), F.max("object_key").alias("last"), F.count(F.lit(1)).alias("n_edges")
    )
    tying = nodes.where(F.col("first") < F.col("last")).select("node", "first", "n_edges").checkpoint()
    ties = split_join(edges.select("node", "object_key"), tying, ["node"], "n_edges")
    _, labels = node_labels(ties.select(F.col("first").alias("node"), "object_key"))
    labels = labels.checkpoint()

    nodes = nodes.select("node", F.col("first").alias("object_key"))
    ids = nodes.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_ids"))
    component = F.coalesce("label", "object_key").alias("component")
    stats = (
        object_rows.join(ids, "object_key", "left")
        .join(labels, "object_key", "left")
        .groupBy(component)
        .agg(
            F.coalesce(F.sum("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"),
            F.count(F.lit(1)).alias("n_objects"),
            F.sum("n_rows").cast("bigint").alias("n_rows"),
        )
    )
    return stats, split_join(nodes, labels.join(ids, "object_key"), ["object_key"], "n_ids", "left").select("node", component)
