"""Quality-control jobs over the registry, the feed, the responses and the catalog.

Each job takes a SparkSession and the folder holding the input tables and
returns a lazy DataFrame; none writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.config import DEFAULT_CONFIG, SEARCH_CONFIG, LoadConfig
from xrefspark.functions.ids import fold, split_prefix
from xrefspark.operators import approx as A
from xrefspark.operators import clusters as CL
from xrefspark.operators import curation as CU
from xrefspark.operators import feed_checks as FC
from xrefspark.operators import graph as G
from xrefspark.operators import registry_checks as RC
from xrefspark.operators import rules as R
from xrefspark.plans.context import FEED_SQL, SCOPE_SQL, LoadContext, with_profile
from xrefspark.plans.reconciliation import DISCREPANCIES_SQL, SPLIT_ACCESSION_SQL
from xrefspark.session import checkpoint_root, run_folder
from xrefspark.sources import xml as X
from xrefspark.sources.tables import Tables


def namespace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL IDs, distinct IDs and objects, key range per namespace and object type."""
    t = Tables(spark, tables_dir)
    return RC.namespace_summary(t.registry, t.logical_db)


def split_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows whose stored prefix or number disagrees with their ID."""
    return RC.split_mismatches(Tables(spark, tables_dir).registry)


def date_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows modified before they were created."""
    return RC.date_anomalies(Tables(spark, tables_dir).registry)


def registry_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows created per year and namespace, with a running total."""
    return RC.registry_growth(Tables(spark, tables_dir).registry)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows pointing to namespaces, object types or users the lookups lack."""
    ctx = LoadContext(spark, tables_dir)
    return RC.orphan_references(ctx.registry, ctx.lookups)


def registry_link_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links stored more than once under different keys."""
    return RC.registry_link_repeats(Tables(spark, tables_dir).registry)


def top_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten objects with the most registry rows."""
    return RC.top_objects(Tables(spark, tables_dir).registry, 10)


def case_variant_ids(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scope IDs stored under spellings that differ only by case."""
    return RC.case_variant_ids(LoadContext(spark, tables_dir, config).scope)


def object_fanout(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links, distinct IDs and NULL-ID rows per scope object."""
    return RC.object_fanout(LoadContext(spark, tables_dir, config).scope)


def stale_target_links(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Target-namespace links that the source scope no longer supports."""
    ctx = LoadContext(spark, tables_dir, config)
    k = ctx.keys("source namespace", "target namespace", "object type")
    target = ctx.registry.where(F.col("namespace_key") == F.lit(k.target_namespace))
    return RC.stale_target_links(target, ctx.scope)


def delete_namespace(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """The registry without every row of the target namespace."""
    t = Tables(spark, tables_dir)
    return RC.delete_namespace(t.registry, t.logical_db, config.target_namespace)


def validate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID list lines that cannot be staged, with the reason."""
    return FC.validate_feed(Tables(spark, tables_dir).id_feed.select("line_no", "ext_id"))


def feed_case_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed IDs present in spellings that differ only by case."""
    return FC.feed_case_twins(Tables(spark, tables_dir).feed)


def padded_ids(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feed spellings with outer spaces, and whether trimming would make them match."""
    ctx = LoadContext(spark, tables_dir, config)
    return FC.padded_ids(ctx.feed, ctx.scope)


def feed_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the ID list delivered more than once."""
    return FC.feed_duplicate_lines(Tables(spark, tables_dir).id_feed)


def feed_spelling_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed spellings listed on more than one line."""
    return FC.feed_spelling_repeats(Tables(spark, tables_dir).feed)


def select_feed(spark: SparkSession, tables_dir: str, config: LoadConfig = SEARCH_CONFIG) -> DataFrame:
    """The catalog's selection of feed IDs, capped at the configured number."""
    return FC.select_feed(Tables(spark, tables_dir).gene_catalog, config.organism, config.max_feed_ids)


def feed_catalog_drift(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """IDs only in the staged feed or only in the uncapped catalog selection."""
    t = Tables(spark, tables_dir)
    return FC.feed_catalog_drift(t.feed, t.gene_catalog, config.organism)


def unmatched_catalog_genes(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unmatched feed IDs the catalog knows: candidates for new links."""
    ctx = LoadContext(spark, tables_dir, config)
    return FC.unmatched_catalog_genes(ctx.profile, ctx.tables.gene_catalog)


def unmatched_elsewhere(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unmatched feed spellings found, ignoring case, in other namespaces or object types."""
    ctx = LoadContext(spark, tables_dir, config)
    return R.unmatched_elsewhere(ctx.stored_profile, ctx.registry)


def discrepancies_by_prefix(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report entries and distinct spellings per rule and ID prefix (the text before the trailing digits)."""
    ctx = LoadContext(spark, tables_dir, config)
    rows = R.discrepancies(ctx.feed.select("ext_id"), ctx.stored_profile)
    return rows.groupBy("rule", split_prefix("ext_id").alias("prefix")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ext_id").alias("n_ids")
    )


def extract_xml_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs of the successful saved responses, in document order, as written."""
    return X.extract_xml_ids(Tables(spark, tables_dir).search_response)


def missing_result_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of search results that no saved response covers, to be fetched again."""
    return X.missing_ranges(X.result_pages(Tables(spark, tables_dir).search_response))


def near_miss_ids(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """For unmatched feed IDs, the registry IDs one typing error away."""
    ctx = LoadContext(spark, tables_dir, config)
    return CU.near_misses(ctx.profile.where(F.col("x") == 0), ctx.scope, ctx.tables.gene_catalog)


def near_miss_links(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registry links that a load would accept once a typing error in their ID is corrected."""
    ctx = LoadContext(spark, tables_dir, config)
    return CU.correctable_links(ctx.stored_profile, ctx.scope, ctx.tables.gene_catalog)


def id_translation_table(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """IDs of all other namespaces for each unambiguous source ID, through their common object."""
    ctx = LoadContext(spark, tables_dir, config)
    checkpoint_root(spark)
    keys = ctx.keys("source namespace", "object type")
    return CU.translations(ctx.scope, ctx.registry, ctx.tables.logical_db, keys.source_namespace, keys.object_type)


def validate_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write saved responses that cannot yield IDs aside, with the first problem of each; return them."""
    out = out_dir or run_folder(spark, "bad_responses")
    bad = X.validate_responses(Tables(spark, tables_dir).search_response)
    bad.write.parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


def response_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful response: IDs, distinct IDs and padded IDs."""
    return X.response_page_stats(Tables(spark, tables_dir).search_response)


def response_feed_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID texts whose count differs between the saved responses and the staged feed."""
    t = Tables(spark, tables_dir)
    return FC.response_feed_diff(X.extract_xml_ids(t.search_response), t.feed)


def _scope_components(ctx: LoadContext):
    scope = ctx.scope
    edges = scope.where(F.col("acc_id").isNotNull()).select(
        fold("acc_id").alias("node"), "object_key"
    )
    rows = scope.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_rows"))
    return G.components(edges, rows)


def xref_components(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clusters of scope IDs and objects linked directly or indirectly."""
    stats, _ = _scope_components(LoadContext(spark, tables_dir, config))
    return stats


def feed_ambiguity_clusters(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each matched feed spelling, the size of its ID-object cluster."""
    ctx = LoadContext(spark, tables_dir, config)
    stats, labels = _scope_components(ctx)
    matched = ctx.profile.where(F.col("x") >= 1).select("ext_id", "outcome", fold("ext_id").alias("node"))
    return (
        matched.join(labels, "node")
        .join(stats, "component")
        .select("ext_id", "component", "n_ids", "n_objects", "outcome")
    )


def separating_links(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links that alone hold an ambiguous cluster together: the likeliest errors."""
    return CL.separating_links(LoadContext(spark, tables_dir, config).scope)


def registry_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Across all namespaces, groups of two or more objects tied by shared IDs."""
    registry = Tables(spark, tables_dir).registry
    edges = registry.where(F.col("acc_id").isNotNull()).select(
        F.struct("namespace_key", fold("acc_id").alias("folded")).alias("node"), "object_key"
    )
    rows = registry.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_rows"))
    stats, _ = G.components(edges, rows)
    return stats.where(F.col("n_objects") >= 2).select("component", "n_objects", "n_ids", "n_rows")


def approx_distinct_feed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct feed spellings, exact and case-folded."""
    return A.approx_distinct_feed_ids(Tables(spark, tables_dir).feed)


def approx_distinct_ids_per_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct IDs per namespace."""
    return A.approx_distinct_ids_per_namespace(Tables(spark, tables_dir).registry)


def approx_heavy_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects holding at least one percent of all registry rows."""
    return A.approx_heavy_objects(Tables(spark, tables_dir).registry)


def approx_object_fanout_quantiles(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate quantiles of links per scope object."""
    return A.approx_object_fanout_quantiles(LoadContext(spark, tables_dir, config).scope)


# Reference SQL stating what each job returns (see plans.context).

NAMESPACE_SUMMARY_SQL = """
SELECT a.namespace_key, a.object_type_key, l.name, count(*) AS n_rows,
       count(*) - count(a.acc_id) AS n_null_ids, count(DISTINCT a.acc_id) AS n_ids,
       count(DISTINCT a.object_key) AS n_objects, min(a.accession_key) AS min_key,
       max(a.accession_key) AS max_key
FROM accession a LEFT JOIN logical_db l ON a.namespace_key = l.namespace_key
GROUP BY a.namespace_key, a.object_type_key, l.name
"""

SPLIT_MISMATCHES_SQL = f"""
WITH expected AS ({SPLIT_ACCESSION_SQL})
SELECT a.accession_key, a.acc_id, a.prefix_part, a.numeric_part,
       e.prefix_part AS expected_prefix, e.numeric_part AS expected_numeric
FROM accession a JOIN expected e ON a.accession_key = e.accession_key
WHERE a.prefix_part IS DISTINCT FROM e.prefix_part OR a.numeric_part IS DISTINCT FROM e.numeric_part
"""

DATE_ANOMALIES_SQL = """
SELECT accession_key, creation_date, modification_date,
       CAST(creation_date - modification_date AS INTEGER) AS days
FROM accession WHERE modification_date < creation_date
"""

REGISTRY_GROWTH_SQL = """
SELECT year, namespace_key, n_rows,
       sum(n_rows) OVER (PARTITION BY namespace_key ORDER BY year) AS cumulative
FROM (SELECT CAST(year(creation_date) AS INTEGER) AS year, namespace_key, count(*) AS n_rows
      FROM accession GROUP BY 1, 2)
"""

ORPHAN_REFERENCES_SQL = """
SELECT accession_key, 'namespace_key' AS "column", CAST(namespace_key AS BIGINT) AS value FROM accession
WHERE namespace_key NOT IN (SELECT namespace_key FROM logical_db)
UNION ALL SELECT accession_key, 'object_type_key', object_type_key FROM accession
WHERE object_type_key NOT IN (SELECT object_type_key FROM object_type)
UNION ALL SELECT accession_key, 'created_by_key', created_by_key FROM accession
WHERE created_by_key NOT IN (SELECT user_key FROM load_user)
UNION ALL SELECT accession_key, 'modified_by_key', modified_by_key FROM accession
WHERE modified_by_key NOT IN (SELECT user_key FROM load_user)
"""

REGISTRY_LINK_REPEATS_SQL = """
SELECT acc_id, namespace_key, object_key, object_type_key, count(*) AS n_rows,
       min(accession_key) AS min_key, max(accession_key) AS max_key
FROM accession GROUP BY acc_id, namespace_key, object_key, object_type_key HAVING count(*) >= 2
"""

TOP_OBJECTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, object_key) AS INTEGER) AS rank,
       object_key, n_rows, n_namespaces
FROM (SELECT object_key, count(*) AS n_rows, count(DISTINCT namespace_key) AS n_namespaces
      FROM accession GROUP BY object_key)
ORDER BY n_rows DESC, object_key LIMIT 10
"""

CASE_VARIANT_IDS_SQL = f"""
WITH scope AS ({SCOPE_SQL})
SELECT lower(acc_id) AS folded, list_sort(list(DISTINCT acc_id)) AS spellings,
       count(*) AS n_rows, count(DISTINCT object_key) AS n_objects
FROM scope WHERE acc_id IS NOT NULL GROUP BY lower(acc_id) HAVING count(DISTINCT acc_id) >= 2
"""

OBJECT_FANOUT_SQL = f"""
WITH scope AS ({SCOPE_SQL})
SELECT object_key, count(*) AS n_links, count(DISTINCT lower(acc_id)) AS n_ids,
       count(*) - count(acc_id) AS n_null_ids
FROM scope GROUP BY object_key
"""

STALE_TARGET_LINKS_SQL = f"""
WITH scope AS ({SCOPE_SQL})
SELECT t.accession_key, t.acc_id, t.object_key, t.object_type_key FROM accession t
WHERE t.namespace_key = (SELECT namespace_key FROM logical_db WHERE name = 'GEO')
  AND NOT EXISTS (SELECT 1 FROM scope s WHERE s.object_key = t.object_key
                  AND lower(s.acc_id) = lower(t.acc_id))
"""

DELETE_NAMESPACE_SQL = """
SELECT * FROM accession
WHERE namespace_key NOT IN (SELECT namespace_key FROM logical_db WHERE name = 'GEO')
"""

VALIDATE_FEED_SQL = """
SELECT line_no, ext_id,
       CASE WHEN ext_id = '' THEN 'empty' WHEN strpos(ext_id, chr(9)) > 0 THEN 'tab'
            ELSE 'line break' END AS reason
FROM id_feed
WHERE ext_id = '' OR strpos(ext_id, chr(9)) > 0 OR strpos(ext_id, chr(10)) > 0
   OR strpos(ext_id, chr(13)) > 0
"""

FEED_CASE_TWINS_SQL = f"""
WITH feed AS ({FEED_SQL})
SELECT lower(ext_id) AS folded, list_sort(list(DISTINCT ext_id)) AS spellings, count(*) AS n_lines
FROM feed GROUP BY lower(ext_id) HAVING count(DISTINCT ext_id) >= 2
"""

PADDED_IDS_SQL = f"""
WITH feed AS ({FEED_SQL}), scope AS ({SCOPE_SQL}),
counts AS (SELECT lower(acc_id) AS folded, count(*) AS n FROM scope
           WHERE acc_id IS NOT NULL GROUP BY lower(acc_id)),
padded AS (SELECT DISTINCT ext_id, trim(ext_id, ' ') AS trimmed FROM feed
           WHERE (starts_with(ext_id, ' ') OR ends_with(ext_id, ' ')) AND trim(ext_id, ' ') <> '')
SELECT p.ext_id, p.trimmed, coalesce(a.n, 0) AS x, coalesce(b.n, 0) AS x_trimmed
FROM padded p LEFT JOIN counts a ON lower(p.ext_id) = a.folded
LEFT JOIN counts b ON lower(p.trimmed) = b.folded
"""

FEED_DUPLICATE_LINES_SQL = """
SELECT line_no, min(ext_id) AS ext_id, min(fetched_at) AS fetched_at, count(*) AS copies
FROM id_feed GROUP BY line_no HAVING count(*) >= 2
"""

FEED_SPELLING_REPEATS_SQL = f"""
WITH feed AS ({FEED_SQL})
SELECT ext_id, count(DISTINCT line_no) AS n_lines, count(*) AS n_rows,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM feed GROUP BY ext_id HAVING count(DISTINCT line_no) >= 2
"""

SELECT_FEED_SQL = """
SELECT ext_id FROM gene_catalog WHERE organism = 'Mus musculus' AND has_profiles
ORDER BY ext_id LIMIT 100000
"""

FEED_CATALOG_DRIFT_SQL = f"""
WITH feed AS ({FEED_SQL}),
fed AS (SELECT DISTINCT ext_id FROM feed),
chosen AS (SELECT ext_id FROM gene_catalog WHERE organism = 'Mus musculus' AND has_profiles)
SELECT ext_id, 'feed_only' AS side FROM fed WHERE ext_id NOT IN (SELECT ext_id FROM chosen)
UNION ALL
SELECT ext_id, 'catalog_only' FROM chosen WHERE ext_id NOT IN (SELECT ext_id FROM fed)
"""

UNMATCHED_CATALOG_GENES_SQL = with_profile(
    """
SELECT p.ext_id, c.symbol, c.organism, c.has_profiles, p.f
FROM profile p JOIN gene_catalog c ON p.ext_id = c.ext_id WHERE p.x = 0
"""
)

APPROX_OBJECT_FANOUT_MAX_SQL = f"""
WITH scope AS ({SCOPE_SQL})
SELECT max(n) AS max_links FROM (SELECT count(*) AS n FROM scope GROUP BY object_key)
"""

UNMATCHED_ELSEWHERE_SQL = with_profile(
    """
SELECT p.ext_id, a.namespace_key, a.object_type_key, count(*) AS n_rows,
       count(DISTINCT a.object_key) AS n_objects
FROM profile p JOIN accession a ON lower(a.acc_id) = lower(p.ext_id)
WHERE p.x = 0
GROUP BY p.ext_id, a.namespace_key, a.object_type_key
"""
)

DISCREPANCIES_BY_PREFIX_SQL = f"""
WITH d AS ({DISCREPANCIES_SQL})
SELECT rule, left(ext_id, length(ext_id) - length(regexp_extract(ext_id, '([0-9]+)$', 1))) AS prefix,
       count(*) AS n_rows, count(DISTINCT ext_id) AS n_ids
FROM d GROUP BY 1, 2
"""

# Per unmatched spelling, the lower-cased scope IDs at an edit distance of 1.
NEAR_MISS_IDS_SQL = with_profile(
    """
SELECT ext_id, near_id, n_objects,
       near_id IN (SELECT lower(ext_id) FROM gene_catalog) AS in_catalog
FROM (SELECT ext_id, lower(ext_id) AS text FROM profile WHERE x = 0)
JOIN (SELECT lower(acc_id) AS near_id, count(DISTINCT object_key) AS n_objects
      FROM scope WHERE acc_id IS NOT NULL GROUP BY lower(acc_id))
  ON abs(length(text) - length(near_id)) <= 1 AND levenshtein(text, near_id) = 1
"""
)

# Near misses of unknown registry IDs, where both texts have no other one and the link is unambiguous.
NEAR_MISS_LINKS_SQL = with_profile(
    f"""
SELECT n.ext_id, s.accession_key, s.acc_id, s.object_key
FROM (
  SELECT ext_id, near_id FROM ({NEAR_MISS_IDS_SQL})
  WHERE NOT in_catalog AND near_id NOT IN (SELECT lower(ext_id) FROM feed)
  QUALIFY count(*) OVER (PARTITION BY ext_id) = 1 AND count(*) OVER (PARTITION BY near_id) = 1
) n
JOIN profile p ON p.ext_id = n.ext_id AND p.f = 1
JOIN scope s ON lower(s.acc_id) = n.near_id
WHERE (SELECT count(*) FROM scope t WHERE lower(t.acc_id) = n.near_id) = 1
  AND s.object_key IN (SELECT object_key FROM scope GROUP BY object_key HAVING count(*) = 1)
"""
)

# Scope rows that share neither ID nor object with another one, with the IDs of their object elsewhere.
ID_TRANSLATION_TABLE_SQL = f"""
WITH scope AS ({SCOPE_SQL}), clear AS (
  SELECT acc_id AS source_id, object_key FROM scope
  WHERE acc_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY lower(acc_id)) = 1
), alone AS (SELECT object_key FROM scope GROUP BY object_key HAVING count(*) = 1),
found AS (
  SELECT DISTINCT source_id, object_key, namespace_key, acc_id AS other_id
  FROM clear JOIN alone USING (object_key) JOIN accession USING (object_key)
  WHERE acc_id IS NOT NULL
    AND namespace_key <> (SELECT namespace_key FROM logical_db WHERE name = 'Entrez Gene')
    AND object_type_key = (SELECT object_type_key FROM object_type WHERE name = 'Marker')
)
SELECT source_id, object_key, namespace_key, name AS namespace, other_id,
       count(*) OVER (PARTITION BY source_id, namespace_key) AS n_ids
FROM found LEFT JOIN logical_db USING (namespace_key)
"""
