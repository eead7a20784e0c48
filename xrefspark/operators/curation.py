"""What curators look at: likely typing errors, and IDs of other namespaces for the same object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrefspark.functions.ids import fold
from xrefspark.operators.skew import split_join


def _edit_keys(text: str, own: int, shorter: int) -> Column:
    """Hashes that two texts share if a single character tells them apart.

    A text with one character replaced equals the other once both lack that place. One
    with a character too many equals the other once it lacks that one: so the text
    itself and its shorter forms are marked by ``own`` and ``shorter``, which the two sides
    use the other way round.
    """
    n = F.char_length(text)
    without = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))
    )
    keys = F.transform(without, lambda t, i: F.array(F.xxhash64(t, F.lit(shorter)), F.xxhash64(t, i + 1)))
    return F.concat(F.array(F.xxhash64(text, F.lit(own))), F.when(n > 0, F.flatten(keys)).otherwise(F.array()))


def near_misses(unmatched: DataFrame, scope: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scope IDs one edit away from each unmatched spelling: (ext_id, near_id, n_objects, in_catalog).

    ``unmatched`` has ``ext_id``. Both sides meet on hashes of what is left when a character is
    missing, so no text is compared with all others. At most one text per letter of the
    alphabet shares such a key, which keeps the groups small.
    """
    wanted = unmatched.select("ext_id", fold("ext_id").alias("text")).distinct().withColumn("a", F.xxhash64("text"))
    ids = (
        scope.where(F.col("acc_id").isNotNull())
        .groupBy(fold("acc_id").alias("near_id"))
        .agg(F.count_distinct("object_key").alias("n_objects"))
        .withColumn("b", F.xxhash64("near_id"))
    )
    # A text has about two keys per character, so it is carried by its hash until pairs are found.
    pairs = (
        wanted.select("a", F.explode(_edit_keys("text", 0, -1)).alias("key"))
        .join(ids.select("b", F.explode(_edit_keys("near_id", -1, 0)).alias("key")), "key")
        .select("a", "b")
        .distinct()
    )
    near = pairs.join(wanted, "a").join(ids, "b").where(F.levenshtein("text", "near_id", 1) == 1)
    known = catalog.select(fold("ext_id").alias("near_id"), F.lit(True).alias("known")).distinct()
    return near.join(known, "near_id", "left").select(
        "ext_id", "near_id", "n_objects", F.coalesce("known", F.lit(False)).alias("in_catalog")
    )


def unambiguous_links(scope: DataFrame) -> DataFrame:
    """Scope rows whose ID, ignoring case (``folded``), and object are on no other scope row."""
    alone = F.count(F.lit(1)) == 1
    per_object = (
        scope.groupBy("object_key")
        .agg(F.min("accession_key").alias("accession_key"), F.min("acc_id").alias("acc_id"), alone.alias("alone"))
        .where("alone")
    )
    per_id = (
        scope.where(F.col("acc_id").isNotNull())
        .groupBy(fold("acc_id").alias("folded"))
        .agg(F.min("object_key").alias("object_key"), alone.alias("alone"))
        .where("alone")
    )
    return per_object.withColumn("folded", fold("acc_id")).join(per_id, ["folded", "object_key"]).drop("alone")


def correctable_links(profile: DataFrame, scope: DataFrame, catalog: DataFrame) -> DataFrame:
    """Links that would load if the registry's ID were corrected: (ext_id, accession_key, acc_id, object_key).

    The registry ID is taken for a typing error if neither the catalog nor the feed has it.
    It is one edit away from an unmatched feed ID that is listed once, neither is close to
    another such ID, and its link is unambiguous. ``profile`` is read several times.
    """
    fed = profile.select(fold("ext_id").alias("near_id")).distinct()
    near = (
        near_misses(profile.where(F.col("x") == 0), scope, catalog)
        .where(~F.col("in_catalog"))
        .join(fed, "near_id", "left_anti")
        .select("ext_id", "near_id")
        .checkpoint()
    )
    only = F.count(F.lit(1)) == 1
    per_feed_id = near.groupBy("ext_id").agg(F.min("near_id").alias("near_id"), only.alias("only")).where("only")
    per_near_id = near.groupBy("near_id").agg(only.alias("only")).where("only")
    return (
        per_feed_id.join(per_near_id, "near_id", "left_semi")
        .join(profile.where(F.col("f") == 1), "ext_id", "left_semi")
        .join(unambiguous_links(scope).withColumnRenamed("folded", "near_id"), "near_id")
        .select("ext_id", "accession_key", "acc_id", "object_key")
    )


def translations(scope: DataFrame, registry: DataFrame, namespaces: DataFrame, source_key: int, type_key: int) -> DataFrame:
    """IDs of other namespaces for each unambiguous scope ID, through their common object.

    An ID is unambiguous if it is on one scope row, ignoring case, and its object is on no other.
    """
    clear = unambiguous_links(scope).withColumnRenamed("acc_id", "source_id")
    others = registry.where(
        (F.col("namespace_key") != source_key) & (F.col("object_type_key") == type_key) & F.col("acc_id").isNotNull()
    ).select("object_key", "namespace_key", F.col("acc_id").alias("other_id"))
    found = clear.select("source_id", "object_key").join(others.distinct(), "object_key").checkpoint()
    # An object may have a large share of a namespace's IDs, so its rows are counted apart.
    counts = found.groupBy("object_key", "namespace_key").agg(F.count(F.lit(1)).alias("n_ids"))
    names = namespaces.select("namespace_key", F.col("name").alias("namespace"))
    return (
        split_join(found, counts, ["object_key", "namespace_key"], "n_ids")
        .join(names, "namespace_key", "left")
        .select("source_id", "object_key", "namespace_key", "namespace", "other_id", "n_ids")
    )
