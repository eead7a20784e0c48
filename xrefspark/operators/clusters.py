"""Ambiguous clusters of IDs and objects: which links hold them together, and which to remove.

Most scope rows have an ID and an object of their own. Only the others are looked at
(:func:`contested`), which are few. Both searches go from objects to IDs and back in steps,
all clusters at once, and store each step. Their number of steps grows with the longest
way through a cluster, not with the number of clusters or links. The edges of hot IDs and
objects are in parts (see :mod:`xrefspark.operators.graph`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrefspark.functions.ids import fold
from xrefspark.operators.graph import edges_in_parts, node_labels, with_values
from xrefspark.operators.rules import multi_id_objects
from xrefspark.operators.skew import split_join
from xrefspark.session import checkpoint_root

#: The links that a search for a free ID has used.
WAY = "array<struct<node: string, object_key: bigint, object_key_parts: int>>"


def contested(scope: DataFrame) -> DataFrame:
    """Scope rows whose object or lower-cased ID (``node``) is on another scope row too."""
    rows = scope.withColumn("node", fold("acc_id"))
    repeated = rows.where(F.col("node").isNotNull()).groupBy("node").agg(F.count(F.lit(1)).alias("x"))
    tagged = split_join(rows, multi_id_objects(scope), ["object_key"], "n_links", "left")
    tagged = split_join(tagged, repeated.where(F.col("x") >= 2), ["node"], "x", "left")
    return tagged.where(F.coalesce("n_links", "x").isNotNull()).select(*rows.columns)


def _marks() -> list[Column]:
    """Two hashes of a link, 128 bits together."""
    return [F.xxhash64(F.lit(seed), "node", "object_key") for seed in (0, 1)]


def _levels(edges: DataFrame, roots: DataFrame) -> list[tuple[str, DataFrame]]:
    """A spanning tree of each cluster, level by level: the key column, and its values with their ``parent``.

    Neighbours of a level are on the level before or on the next one, so only the one
    before has to be left out.
    """
    here, there = "object_key", "node"
    levels = [(here, roots.withColumn("parent", F.lit(None).cast("string")))]
    while True:
        level = levels[-1][1]
        reached = (
            with_values(edges, level, here, "component")
            .groupBy(there)
            .agg(
                F.min(here).alias("parent"),
                F.min("component").alias("component"),
                F.max(f"{there}_parts").alias(f"{there}_parts"),
            )
        )
        if len(levels) > 1:
            reached = reached.join(levels[-2][1], there, "left_anti")
        reached = reached.checkpoint()
        if len(levels) > 1 and reached.isEmpty():
            return levels
        levels.append((there, reached))
        here, there = there, here


def separating_links(scope: DataFrame) -> DataFrame:
    """Links whose removal splits a cluster in two parts that both hold an ID and an object.

    Each link has two random marks, and each ID and object the exclusive or of the marks of
    its links. Over a branch of a spanning tree the links inside cancel out. If what is left
    is the mark of the link to the branch's parent, no other link leaves the branch. (Other links
    could only cancel out by chance, one in 2**128.) Sums over branches are built from the last level up.
    """
    checkpoint_root(scope.sparkSession)
    rows = contested(scope).where(F.col("node").isNotNull())
    links = rows.groupBy("node", "object_key").agg(F.count(F.lit(1)).alias("n_rows")).checkpoint()
    edges = edges_in_parts(links)
    _, labels = node_labels(edges)
    marked = edges.withColumns(dict(zip(("a", "b"), _marks())))
    totals = {
        key: marked.groupBy(key)
        .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max(f"{key}_parts").alias(f"{key}_parts"))
        .checkpoint()
        for key in ("node", "object_key")
    }
    roots = labels.where(F.col("label") == F.col("object_key")).join(totals["object_key"], "object_key")
    levels = _levels(edges, roots.select("object_key", F.col("label").alias("component"), "object_key_parts"))

    below, found = None, None
    for key, level in reversed(levels):
        other = "node" if key == "object_key" else "object_key"
        branch = level.select(key, "parent", "component").join(totals[key].select(key, "a", "b"), key)
        branch = branch.withColumns(
            {"objects": F.lit(int(key == "object_key")).cast("bigint"), "ids": F.lit(int(key == "node")).cast("bigint")}
        )
        if below is not None:
            zero = F.lit(0).cast("bigint")
            branch = branch.join(below, key, "left").select(
                key,
                "parent",
                "component",
                *(F.col(c).bitwiseXOR(F.coalesce(f"{c}_below", zero)).alias(c) for c in ("a", "b")),
                *((F.col(c) + F.coalesce(f"{c}_below", zero)).alias(c) for c in ("objects", "ids")),
            )
        branch = branch.withColumnRenamed("parent", other).checkpoint()
        if level is levels[0][1]:
            break
        below = branch.groupBy(other).agg(
            *(F.bit_xor(c).alias(f"{c}_below") for c in ("a", "b")),
            *(F.sum(c).alias(f"{c}_below") for c in ("objects", "ids")),
        )
        a, b = _marks()
        alone = branch.where((F.col("a") == a) & (F.col("b") == b) & (F.col("objects") > 0) & (F.col("ids") > 0)).select(
            "node", "object_key", "component", "objects", "ids", F.lit(key == "node").alias("id_below")
        )
        found = alone if found is None else found.unionByName(alone)

    whole = branch.select(
        "component",
        F.col("objects").alias("all_objects"),
        F.col("ids").alias("all_ids"),
        (F.col("objects") + F.col("ids")).alias("size"),
    )
    rest = F.col("all_objects") - F.col("objects")
    return (
        split_join(found, whole, ["component"], "size")
        .where((rest > 0) & (F.col("all_ids") > F.col("ids")))
        .join(links, ["node", "object_key"])
        .select(
            F.col("node").alias("folded"),
            "object_key",
            "component",
            "n_rows",
            F.when(F.col("id_below"), F.col("objects")).otherwise(rest).alias("id_side_objects"),
            F.when(F.col("id_below"), rest).otherwise(F.col("objects")).alias("object_side_objects"),
        )
    )


def largest_matching(links: DataFrame) -> DataFrame:
    """As many of the links (node, object_key) as possible with no ID and no object twice.

    Every object without a partner searches for a free ID: over a link to an ID, from there to
    its partner, over that one's other links, and so on. Each ID belongs to the first
    search that reaches it, so the ways that are found never cross. Along each of them the partners
    change, which gives one pair more. When no search finds a free ID, no larger matching exists.
    """
    checkpoint_root(links.sparkSession)
    edges = edges_in_parts(links)
    objects = edges.groupBy("object_key").agg(F.max("object_key_parts").alias("object_key_parts")).checkpoint()
    pair = F.struct("node", "object_key", "object_key_parts")
    pairs = edges.select("node", "object_key", "object_key_parts").limit(0)
    while True:
        searches = objects.join(pairs, "object_key", "left_anti").select(
            "*", F.col("object_key").alias("root"), F.array().cast(WAY).alias("way")
        )
        found, seen = [], None
        while True:
            reached = (
                with_values(edges, searches, "object_key", "root", "way")
                .groupBy("node")
                .agg(F.min_by(F.struct("object_key", "object_key_parts", "root", "way"), "object_key").alias("by"))
                .select("node", "by.*")
            )
            if seen is not None:
                reached = reached.join(seen, "node", "left_anti")
            partners = pairs.select(
                "node", F.col("object_key").alias("partner"), F.col("object_key_parts").alias("partner_parts")
            )
            step = (
                reached.select("node", "root", F.concat("way", F.array(pair)).alias("way"))
                .join(partners, "node", "left")
                .checkpoint()
            )
            n_free, n_taken = step.agg(F.count_if(F.col("partner").isNull()), F.count("partner")).first()
            ends = step.where(F.col("partner").isNull()).groupBy("root").agg(F.min_by("way", "node").alias("way"))
            if n_free:
                found.append(ends)
            if not n_taken:
                break
            seen = step.select("node") if seen is None else seen.union(step.select("node"))
            searches = (
                step.where(F.col("partner").isNotNull())
                .join(ends, "root", "left_anti")
                .select(F.col("partner").alias("object_key"), F.col("partner_parts").alias("object_key_parts"), "root", "way")
            )
        if not found:
            return pairs.select("node", "object_key")
        changed = found[0]
        for ends in found[1:]:
            changed = changed.union(ends)
        changed = changed.select(F.inline("way"))
        pairs = pairs.join(changed, "node", "left_anti").union(changed).checkpoint()


def surplus_links(scope: DataFrame) -> DataFrame:
    """The contested scope rows with their ``component``, and whether each is ``surplus``.

    Without the surplus rows, which are as few as possible, every ID has one object and every
    object one ID. A row with a NULL ID is in no other object's way, so an object that has
    one keeps it and leaves its IDs to others.
    """
    checkpoint_root(scope.sparkSession)
    rows = contested(scope).checkpoint()
    links = rows.groupBy("node", "object_key").agg(F.min("accession_key").alias("accession_key")).checkpoint()
    without_id = links.where(F.col("node").isNull())
    edges = links.where(F.col("node").isNotNull())
    matched = largest_matching(edges.join(without_id, "object_key", "left_anti"))
    kept = edges.join(matched, ["node", "object_key"]).select("accession_key").union(without_id.select("accession_key"))
    _, labels = node_labels(edges)
    sizes = rows.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_links"))
    components = sizes.join(labels, "object_key", "left").withColumn("component", F.coalesce("label", "object_key"))
    return (
        split_join(rows, components, ["object_key"], "n_links")
        .join(kept.withColumn("kept", F.lit(True)), "accession_key", "left")
        .select(*scope.columns, "component", F.col("kept").isNull().alias("surplus"))
    )
