"""Matching a feed against the registry scope, and the three discrepancy rules.

Terms (for one exact feed spelling):

- ``f``: its feed rows (the feed is a bag; repeated lines count).
- ``x``: scope rows whose ID equals it after lower-casing. Nothing is trimmed;
  a NULL ID matches nothing.
- ``shared``: some matched object holds two or more scope rows (rows with a NULL
  ID and repeated rows count).

Rule 1 (``x = 0``) reports every feed row; rule 2 (``f * x > 1``) and rule 3
(``shared``) report the spelling once each. A spelling is accepted, and becomes
a registry row, when ``f = 1``, ``x = 1`` and it is not shared.

The rules and the accepted links are derived from one per-spelling profile.
Both sides are aggregated before they meet (feed rows per spelling, scope rows
per lower-cased ID and per object), so the feed and the registry are joined
once, on the folded ID, and no join multiplies rows; only ``match_ids``, whose
result is every pair, joins rows. Grouping and exclusion use the exact
spelling, while only the match ignores case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrefspark.config import RULE_MESSAGES
from xrefspark.functions.ids import fold
from xrefspark.operators.skew import split_join


def scope_xref(registry: DataFrame, namespace_key: int, object_type_key: int) -> DataFrame:
    """Links of one namespace and object type: (accession_key, acc_id, object_key).

    Every row stays, NULL IDs and repeated links included. The flags are not tested.
    """
    return registry.where(
        (F.col("namespace_key") == F.lit(namespace_key))
        & (F.col("object_type_key") == F.lit(object_type_key))
    ).select("accession_key", "acc_id", "object_key")


def object_links(scope: DataFrame) -> DataFrame:
    """Scope rows per object: (object_key, n_links)."""
    return scope.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_links"))


def multi_id_objects(scope: DataFrame) -> DataFrame:
    """Objects with two or more scope rows, whatever the feed holds."""
    return object_links(scope).where(F.col("n_links") >= 2)


def folded_links(scope: DataFrame) -> DataFrame:
    """Per lower-cased scope ID: x, the largest link count of its objects, the smallest object.

    Also how many objects it has, on how many rows it names the same object at most, and
    how many rows with another ID (or none) one of its objects has at most.

    Scope rows are first reduced to (folded ID, object) pairs by a partial
    aggregation; the link count of each object is the sum over its pairs (the
    pair with a NULL ID carries the NULL-ID rows), so the scope is scanned and
    shuffled once. Each pair then learns its object's link count. That join is
    on ``object_key``, where one placeholder object may hold a large share of
    the rows, so hot objects are broadcast (see :func:`split_join`). The NULL
    group never matches a feed spelling, so it needs no filter.
    """
    pairs = scope.groupBy(fold("acc_id").alias("folded"), "object_key").agg(
        F.count(F.lit(1)).alias("c")
    )
    links = pairs.groupBy("object_key").agg(F.sum("c").alias("n_links"))
    with_links = split_join(pairs, links, ["object_key"], "n_links")
    return with_links.groupBy("folded").agg(
        F.sum("c").alias("x"),
        F.max("n_links").alias("max_links"),
        F.min("object_key").alias("object_key"),
        F.count(F.lit(1)).alias("n_objects"),
        F.max("c").alias("most_repeats"),
        F.max(F.col("n_links") - F.col("c")).alias("most_others"),
    )


def spelling_counts(feed: DataFrame) -> DataFrame:
    """Feed rows per exact spelling: (ext_id, f)."""
    return feed.groupBy("ext_id").agg(F.count(F.lit(1)).alias("f"))


def profile_ids(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Per exact feed spelling: ext_id, f, x, shared, object_key, outcome."""
    return profile_from_counts(spelling_counts(feed), scope)


def profile_from_counts(counts: DataFrame, scope: DataFrame) -> DataFrame:
    """The profile from feed rows already counted per spelling, (ext_id, f); other columns stay."""
    spelled = counts.withColumn("folded", fold("ext_id"))
    joined = spelled.join(folded_links(scope), "folded", "left")
    x = F.coalesce(F.col("x"), F.lit(0)).cast("bigint")
    shared = F.coalesce(F.col("max_links") > 1, F.lit(False))
    outcome = (
        F.when(x == 0, F.lit("unmatched"))
        .when((F.col("f") == 1) & (x == 1) & ~shared, F.lit("accepted"))
        .otherwise(F.lit("flagged"))
    )
    return joined.select(
        *[c for c in counts.columns if c != "f"],
        F.col("f").cast("bigint").alias("f"),
        x.alias("x"),
        shared.alias("shared"),
        F.col("object_key"),
        outcome.alias("outcome"),
    )


def _many():
    # f * x > 1 for x >= 1, written without the product so it cannot overflow.
    return (F.col("x") >= 1) & ((F.col("f") > 1) | (F.col("x") > 1))


def match_ids(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Every (feed row, scope row) pair that matches ignoring case.

    A spelling on f rows matching x scope rows gives f * x pairs; this is the
    one operator whose output is a product, so it joins rows. Each side is read and
    shuffled once. Where an ID has very many rows, adaptive execution splits its partition on
    either side, so its pairs are produced by several tasks.
    """
    left = feed.select("line_no", "ext_id", fold("ext_id").alias("folded"))
    right = scope.where(F.col("acc_id").isNotNull()).select(
        fold("acc_id").alias("folded"), "accession_key", "object_key"
    )
    return left.join(right, "folded").select("line_no", "ext_id", "accession_key", "object_key")


def unmatched_rows(feed: DataFrame, profile: DataFrame) -> DataFrame:
    """Rule 1: feed rows whose spelling matches nothing, one row per occurrence."""
    unmatched = profile.where(F.col("x") == 0).select("ext_id", "f")
    return split_join(feed, unmatched, ["ext_id"], "f", "left_semi").select(*feed.columns)


def multi_match_ids(profile: DataFrame) -> DataFrame:
    """Rule 2: spellings with more than one joined feed-to-scope row."""
    return profile.where(_many()).select("ext_id")


def shared_object_ids(profile: DataFrame) -> DataFrame:
    """Rule 3: spellings matching an object that holds several scope rows."""
    return profile.where(F.col("shared")).select("ext_id")


def discrepancy_rows(feed: DataFrame, profile: DataFrame) -> DataFrame:
    """Bag union of the three rules: (rule, ext_id, message, tie).

    ``tie`` is the feed line of a rule-1 row (0 for rules 2 and 3). It makes
    every row's sort key unique, so ordering the report can spread a spelling
    repeated on many lines over several range partitions.
    """
    feed = feed if "line_no" in feed.columns else feed.withColumn("line_no", F.lit(0).cast("bigint"))

    def tag(df: DataFrame, rule: int, tie) -> DataFrame:
        return df.select(
            F.lit(rule).cast("int").alias("rule"),
            "ext_id",
            F.lit(RULE_MESSAGES[rule]).alias("message"),
            tie.cast("bigint").alias("tie"),
        )

    return (
        tag(unmatched_rows(feed.select("line_no", "ext_id"), profile), 1, F.col("line_no"))
        .unionByName(tag(multi_match_ids(profile), 2, F.lit(0)))
        .unionByName(tag(shared_object_ids(profile), 3, F.lit(0)))
    )


def discrepancies(feed: DataFrame, profile: DataFrame) -> DataFrame:
    """Bag union of the three rules: (rule, ext_id, message)."""
    return discrepancy_rows(feed, profile).select("rule", "ext_id", "message")


def flagged_ids(profile: DataFrame) -> DataFrame:
    """Distinct spellings under any rule; case-sensitive."""
    return profile.where(F.col("outcome") != "accepted").select("ext_id")


def exclude_flagged(profile: DataFrame) -> DataFrame:
    """Accepted links, one per spelling: (ext_id, object_key)."""
    return profile.where(F.col("outcome") == "accepted").select("ext_id", "object_key")


def discrepancy_causes(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Per flagged spelling that matches something, what it is flagged for.

    ``duplicates_only`` marks spellings that would load if repeated feed lines and
    repeated links were merged: one object, which has no other ID.
    """
    matched = spelling_counts(feed).withColumn("folded", fold("ext_id")).join(folded_links(scope), "folded")
    other_ids = F.col("most_others") > 0
    return matched.where((F.col("f") > 1) | (F.col("x") > 1) | (F.col("max_links") > 1)).select(
        "ext_id",
        "n_objects",
        (F.col("f") > 1).alias("repeated_line"),
        (F.col("most_repeats") > 1).alias("repeated_link"),
        other_ids.alias("other_ids"),
        ((F.col("n_objects") == 1) & ~other_ids).alias("duplicates_only"),
    )


def rule_sets(profile: DataFrame) -> DataFrame:
    """Per spelling, the rules it breaks ('1', '2', '3', '2,3') or 'accepted', with its report rows."""
    many = _many()
    shared = F.col("shared")
    rule_set = (
        F.when(F.col("x") == 0, F.lit("1"))
        .when(many & shared, F.lit("2,3"))
        .when(many, F.lit("2"))
        .when(shared, F.lit("3"))
        .otherwise(F.lit("accepted"))
    )
    rows = (
        F.when(F.col("x") == 0, F.col("f"))
        .otherwise(many.cast("bigint") + shared.cast("bigint"))
    )
    return profile.select("ext_id", rule_set.alias("rule_set"), rows.alias("report_rows"))


def rule_overlap(profile: DataFrame) -> DataFrame:
    return (
        rule_sets(profile)
        .groupBy("rule_set")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("report_rows").cast("bigint").alias("n_report_rows"),
        )
    )


def discrepancy_counts(profile: DataFrame) -> DataFrame:
    """Three rows, rules 1 to 3, with report rows and distinct spellings (zeros kept)."""
    many = _many()
    one = F.col("x") == 0
    totals = profile.agg(
        F.sum(F.when(one, F.col("f")).otherwise(0)).alias("r1_rows"),
        F.count(F.when(one, True)).alias("r1_ids"),
        F.count(F.when(many, True)).alias("r2"),
        F.count(F.when(F.col("shared"), True)).alias("r3"),
    )
    entries = F.array(
        F.struct(F.lit(1).alias("rule"), F.col("r1_rows").alias("n_rows"), F.col("r1_ids").alias("n_ids")),
        F.struct(F.lit(2).alias("rule"), F.col("r2").alias("n_rows"), F.col("r2").alias("n_ids")),
        F.struct(F.lit(3).alias("rule"), F.col("r3").alias("n_rows"), F.col("r3").alias("n_ids")),
    )
    messages = F.create_map(*[x for r, m in RULE_MESSAGES.items() for x in (F.lit(r), F.lit(m))])
    return totals.select(F.explode(entries).alias("e")).select(
        F.col("e.rule").cast("int").alias("rule"),
        messages[F.col("e.rule")].alias("message"),
        F.coalesce(F.col("e.n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("e.n_ids"), F.lit(0)).cast("bigint").alias("n_ids"),
    )


def load_counts(profile: DataFrame) -> DataFrame:
    """One row: report entries and accepted links, both from the profile."""
    many = _many()
    entries = (
        F.when(F.col("x") == 0, F.col("f")).otherwise(0)
        + many.cast("bigint")
        + F.col("shared").cast("bigint")
    )
    return profile.agg(
        F.coalesce(F.sum(entries), F.lit(0)).cast("bigint").alias("n_discrepancies"),
        F.count(F.when(F.col("outcome") == "accepted", True)).cast("bigint").alias("n_associations"),
    )


def id_fanout_histogram(profile: DataFrame) -> DataFrame:
    return profile.groupBy("x").agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("f").cast("bigint").alias("n_lines")
    )


def unmatched_elsewhere(profile: DataFrame, registry: DataFrame) -> DataFrame:
    """Where unmatched spellings do occur: per spelling, namespace and object type of the registry.

    The unmatched spellings are few next to the registry; the registry is
    semi-joined to their folded texts first (adaptive execution broadcasts the
    small side when its measured size allows), so only matching rows are
    grouped.
    """
    unmatched = profile.where(F.col("x") == 0).select("ext_id", fold("ext_id").alias("folded"))
    rows = registry.where(F.col("acc_id").isNotNull()).select(
        fold("acc_id").alias("folded"), "namespace_key", "object_type_key", "object_key"
    )
    hits = rows.join(unmatched.select("folded").distinct(), "folded", "left_semi")
    per_text = hits.groupBy("folded", "namespace_key", "object_type_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("object_key").alias("n_objects")
    )
    return unmatched.join(per_text, "folded").select(
        "ext_id", "namespace_key", "object_type_key", "n_rows", "n_objects"
    )
