"""Quality checks over the registry and its lookups.

All of them are scans with partial (map-side) aggregation; none collects a
group. The lookup tables are fixed, small reference tables, so joins to them
are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xrefspark.functions.ids import fold, split_numeric, split_prefix
from xrefspark.operators.skew import split_join


def namespace_summary(registry: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Size and shape of the registry per (namespace, object type), with the namespace name."""
    stats = registry.groupBy("namespace_key", "object_type_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("acc_id").isNull(), True)).alias("n_null_ids"),
        F.count_distinct("acc_id").alias("n_ids"),
        F.count_distinct("object_key").alias("n_objects"),
        F.min("accession_key").alias("min_key"),
        F.max("accession_key").alias("max_key"),
    )
    names = namespaces.select("namespace_key", "name")
    return stats.join(F.broadcast(names), "namespace_key", "left").select(
        "namespace_key", "object_type_key", "name", "n_rows", "n_null_ids", "n_ids",
        "n_objects", "min_key", "max_key",
    )


def split_mismatches(registry: DataFrame) -> DataFrame:
    """Rows whose stored prefix or number differs from the split of their ID (NULL equals NULL)."""
    expected = registry.select(
        "accession_key", "acc_id", "prefix_part", "numeric_part",
        split_prefix("acc_id").alias("expected_prefix"),
        split_numeric("acc_id").alias("expected_numeric"),
    )
    return expected.where(
        ~F.col("prefix_part").eqNullSafe(F.col("expected_prefix"))
        | ~F.col("numeric_part").eqNullSafe(F.col("expected_numeric"))
    )


def date_anomalies(registry: DataFrame) -> DataFrame:
    """Rows modified before they were created, with the gap in days."""
    return registry.where(F.col("modification_date") < F.col("creation_date")).select(
        "accession_key",
        "creation_date",
        "modification_date",
        F.datediff("creation_date", "modification_date").cast("int").alias("days"),
    )


def registry_growth(registry: DataFrame) -> DataFrame:
    """Rows created per year and namespace, with a running total per namespace."""
    per_year = registry.groupBy(
        F.year("creation_date").cast("int").alias("year"), "namespace_key"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the aggregate (years x namespaces), not over registry rows.
    running = Window.partitionBy("namespace_key").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_year.withColumn("cumulative", F.sum("n_rows").over(running).cast("bigint"))


def _missing_references(registry: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Add ``missing``: the key columns of a row whose values their lookups lack, each (column, value)."""
    checks = [
        ("namespace_key", lookups["logical_db"], "namespace_key"),
        ("object_type_key", lookups["object_type"], "object_type_key"),
        ("created_by_key", lookups["load_user"], "user_key"),
        ("modified_by_key", lookups["load_user"], "user_key"),
    ]
    df = registry
    for column, lookup, key in checks:
        known = lookup.select(F.col(key).alias(column)).distinct().withColumn(f"_{column}_known", F.lit(True))
        df = df.join(F.broadcast(known), column, "left")
    missing = F.array(
        *[
            F.when(
                F.col(f"_{c}_known").isNull(),
                F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("value")),
            )
            for c, _, _ in checks
        ]
    )
    return df.select(*registry.columns, F.filter(missing, lambda s: s.isNotNull()).alias("missing"))


def orphan_references(registry: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """One row per registry row and key column whose value is missing from its lookup."""
    return (
        _missing_references(registry, lookups)
        .select("accession_key", F.explode("missing").alias("m"))
        .select("accession_key", "m.column", "m.value")
    )


def rows_to_set_aside(registry: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Registry rows that a clean registry lacks, unchanged, with the ``reason`` for each.

    These are rows with a reference that its lookup lacks and, among the others, every
    repeat of a link but the one with the smallest key. Rows without an ID aren't repeats.
    """
    link = ["acc_id", "namespace_key", "object_key", "object_type_key"]
    checked = _missing_references(registry, lookups)
    broken = checked.where(F.size("missing") > 0).withColumn(
        "reason", F.concat(F.lit("unknown "), F.array_join("missing.column", ", "))
    )
    whole = checked.where((F.size("missing") == 0) & F.col("acc_id").isNotNull()).drop("missing")
    first = (
        whole.groupBy(*link)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("accession_key").alias("first_key"))
        .where(F.col("n_rows") > 1)
    )
    repeats = split_join(whole, first, link, "n_rows").where(F.col("accession_key") != F.col("first_key"))
    repeats = repeats.withColumn("reason", F.concat(F.lit("repeats the link of key "), F.col("first_key")))
    columns = [*registry.columns, "reason"]
    return broken.select(*columns).unionByName(repeats.select(*columns))


def registry_link_repeats(registry: DataFrame) -> DataFrame:
    """Links stored more than once under different keys (NULL IDs group together)."""
    return (
        registry.groupBy("acc_id", "namespace_key", "object_key", "object_type_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("accession_key").alias("min_key"),
            F.max("accession_key").alias("max_key"),
        )
        .where(F.col("n_rows") >= 2)
    )


def top_objects(registry: DataFrame, n: int = 10) -> DataFrame:
    """The n objects with the most rows across all namespaces, ties by key."""
    per_object = registry.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("namespace_key").alias("n_namespaces"),
    )
    order = [F.col("n_rows").desc(), F.col("object_key").asc()]
    # A top-n report: per-partition top-n merged into n rows, then ranked.
    top = per_object.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "object_key",
        "n_rows",
        "n_namespaces",
    )


def case_variant_ids(scope: DataFrame) -> DataFrame:
    """Scope IDs stored under several spellings that differ only by case.

    Rows are first reduced to distinct (folded, spelling, object) triples, so the
    collected list holds distinct spellings only, never the rows of a group.
    """
    triples = (
        scope.where(F.col("acc_id").isNotNull())
        .groupBy(fold("acc_id").alias("folded"), "acc_id", "object_key")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    per_spelling = triples.groupBy("folded", "acc_id").agg(F.sum("c").alias("c"))
    spellings = per_spelling.groupBy("folded").agg(
        F.array_sort(F.collect_list("acc_id")).alias("spellings"),
        F.sum("c").cast("bigint").alias("n_rows"),
    )
    objects = triples.groupBy("folded").agg(F.count_distinct("object_key").alias("n_objects"))
    return (
        spellings.where(F.size("spellings") >= 2)
        .join(objects, "folded")
        .select("folded", "spellings", "n_rows", "n_objects")
    )


def object_fanout(scope: DataFrame) -> DataFrame:
    """Per scope object: links, distinct case-folded IDs and NULL-ID rows."""
    return scope.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct(fold("acc_id")).alias("n_ids"),
        F.count(F.when(F.col("acc_id").isNull(), True)).alias("n_null_ids"),
    )


def stale_target_links(target: DataFrame, scope: DataFrame) -> DataFrame:
    """Target rows with no scope row of the same object and case-folded ID.

    The join key is the (object, folded ID) pair, so a placeholder object with
    many IDs spreads over many keys.
    """
    supported = (
        scope.where(F.col("acc_id").isNotNull())
        .select("object_key", fold("acc_id").alias("folded"))
        .distinct()
    )
    cols = ["accession_key", "acc_id", "object_key", "object_type_key"]
    # NULL-ID rows can never match; they bypass the join instead of all hashing
    # to one partition.
    unmatchable = target.where(F.col("acc_id").isNull()).select(*cols)
    checked = (
        target.where(F.col("acc_id").isNotNull())
        .select(*cols, fold("acc_id").alias("folded"))
        .join(supported, ["object_key", "folded"], "left_anti")
        .select(*cols)
    )
    return checked.unionByName(unmatchable)


def delete_namespace(registry: DataFrame, namespaces: DataFrame, name: str) -> DataFrame:
    """Registry without the rows of the namespace(s) named exactly ``name`` (semi-join delete)."""
    named = namespaces.where(F.col("name") == F.lit(name)).select("namespace_key")
    return registry.join(F.broadcast(named), "namespace_key", "left_anti").select(*registry.columns)
