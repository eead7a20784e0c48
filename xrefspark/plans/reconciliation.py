"""Reconciliation jobs: scope, matches, rules, accepted links, keys and new rows.

Each job takes a SparkSession and the folder holding the input tables, and
returns a lazy DataFrame. Configured names are resolved first; a name that is
missing from its lookup or sits on several rows fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.config import DEFAULT_CONFIG, LoadConfig
from xrefspark.operators import keys as K
from xrefspark.operators import lookups as L
from xrefspark.operators import rules as R
from xrefspark.plans.context import FEED_SQL, PROFILE_SQL, SCOPE_SQL, LoadContext, with_profile
from xrefspark.sources.tables import scan_registry as _scan_registry


def scope_xref(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registry links of the source namespace and object type, the only links matched."""
    return LoadContext(spark, tables_dir, config).scope


def id_profile(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per exact feed spelling, the counts that decide every rule and the outcome."""
    return LoadContext(spark, tables_dir, config).profile


def match_ids(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every feed row paired with each scope link it matches ignoring case."""
    ctx = LoadContext(spark, tables_dir, config)
    return R.match_ids(ctx.feed, ctx.scope)


def unmatched_ids(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule 1: feed rows matching no scope link, one row per occurrence."""
    ctx = LoadContext(spark, tables_dir, config)
    return R.unmatched_rows(ctx.feed.select("line_no", "ext_id"), ctx.stored_profile).select("line_no", "ext_id")


def multi_match_ids(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule 2: spellings giving more than one joined feed-to-scope row."""
    return R.multi_match_ids(LoadContext(spark, tables_dir, config).profile)


def multi_id_objects(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Objects holding two or more scope links, whatever the feed holds."""
    return R.multi_id_objects(LoadContext(spark, tables_dir, config).scope)


def shared_object_ids(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule 3: spellings matching an object with several scope links."""
    return R.shared_object_ids(LoadContext(spark, tables_dir, config).profile)


def discrepancies(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """All report entries of the three rules with rule number and message."""
    ctx = LoadContext(spark, tables_dir, config)
    return R.discrepancies(ctx.feed.select("ext_id"), ctx.stored_profile)


def discrepancy_causes(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Why each flagged ID is flagged, and which would load if repeated lines and links were merged."""
    ctx = LoadContext(spark, tables_dir, config)
    return R.discrepancy_causes(ctx.feed, ctx.scope)


def flagged_ids(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct spellings under any rule, never loaded."""
    return R.flagged_ids(LoadContext(spark, tables_dir, config).profile)


def exclude_flagged(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted links: one (ext_id, object_key) per unflagged spelling."""
    return R.exclude_flagged(LoadContext(spark, tables_dir, config).profile)


def discrepancy_counts(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per rule: report entries and distinct spellings, for the run log."""
    return R.discrepancy_counts(LoadContext(spark, tables_dir, config).profile)


def load_counts(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report entries and accepted links of a run."""
    return R.load_counts(LoadContext(spark, tables_dir, config).profile)


def rule_overlap(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spellings and report rows per combination of broken rules."""
    return R.rule_overlap(LoadContext(spark, tables_dir, config).profile)


def id_fanout_histogram(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many spellings (and their lines) match 0, 1, 2, ... scope links."""
    return R.id_fanout_histogram(LoadContext(spark, tables_dir, config).profile)


def next_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first key a load may use: the largest key of the whole registry plus one."""
    return K.next_key(_scan_registry(spark, tables_dir).select("accession_key"))


def accepted_keyed(ctx: LoadContext) -> DataFrame:
    """Accepted links numbered from the next key, in binary ID order."""
    start = K.next_key_value(ctx.registry.select("accession_key"))
    return K.assign_keys(R.exclude_flagged(ctx.profile), start)


def new_rows(ctx: LoadContext) -> DataFrame:
    """The registry rows a load would add to the target namespace."""
    k = ctx.keys()
    return K.build_accession_rows(
        accepted_keyed(ctx), k.target_namespace, k.object_type, k.load_user, ctx.config.load_date
    )


def assign_keys(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted links with consecutive new keys in ID text order."""
    return accepted_keyed(LoadContext(spark, tables_dir, config))


def build_accession_rows(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keyed accepted links as full 13-column rows of the target namespace."""
    return new_rows(LoadContext(spark, tables_dir, config))


def resolve_keys(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """The four configured names and their keys; fails unless each is on one row."""
    ctx = LoadContext(spark, tables_dir, config)
    ctx.keys()
    return L.resolve_keys(spark, ctx.lookups, config)


def lookup_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup names on several rows, which a load cannot resolve."""
    return L.lookup_name_conflicts(LoadContext(spark, tables_dir).lookups)


def scan_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with its fixed 13-column schema."""
    return _scan_registry(spark, tables_dir)


def split_accession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry ID split into a text prefix and a trailing number."""
    reg = _scan_registry(spark, tables_dir).select("accession_key", "acc_id")
    return K.split_accession(reg).select("accession_key", "acc_id", "prefix_part", "numeric_part")


def objects_with_twin_links(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Objects that would receive two or more new links differing only in case."""
    accepted = R.exclude_flagged(LoadContext(spark, tables_dir, config).profile)
    return (
        accepted.groupBy("object_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("ext_id")).alias("spellings"))
        .where(F.col("n") >= 2)
        .select("object_key", "spellings")
    )


def target_refresh_diff(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links a refresh would add, remove or keep in the target namespace.

    Links are distinct (acc_id, object_key, object_type_key) triples; IDs compare
    exactly and NULL equals NULL.
    """
    ctx = LoadContext(spark, tables_dir, config)
    k = ctx.keys()
    triple = ["acc_id", "object_key", "object_type_key"]
    old = (
        ctx.registry.where(F.col("namespace_key") == F.lit(k.target_namespace))
        .select(*triple)
        .distinct()
        .withColumn("_old", F.lit(True))
    )
    new = new_rows(ctx).select(*[F.col(c).alias(f"n_{c}") for c in triple]).distinct().withColumn("_new", F.lit(True))
    cond = [F.col(c).eqNullSafe(F.col(f"n_{c}")) for c in triple]
    both = old.join(new, cond[0] & cond[1] & cond[2], "full_outer")
    change = (
        F.when(F.col("_old") & F.col("_new"), F.lit("kept"))
        .when(F.col("_old"), F.lit("removed"))
        .otherwise(F.lit("added"))
    )
    return both.select(
        *[F.when(F.col("_old").isNotNull(), F.col(c)).otherwise(F.col(f"n_{c}")).alias(c) for c in triple],
        change.alias("change"),
    )


# Reference SQL stating what each job returns (see plans.context).

SCOPE_XREF_SQL = SCOPE_SQL

ID_PROFILE_SQL = PROFILE_SQL

MATCH_IDS_SQL = f"""
WITH feed AS ({FEED_SQL}), scope AS ({SCOPE_SQL})
SELECT f.line_no, f.ext_id, s.accession_key, s.object_key
FROM feed f JOIN scope s ON lower(f.ext_id) = lower(s.acc_id)
"""

UNMATCHED_IDS_SQL = with_profile(
    "SELECT f.line_no, f.ext_id FROM feed f JOIN profile p ON f.ext_id = p.ext_id WHERE p.x = 0"
)

MULTI_MATCH_IDS_SQL = with_profile("SELECT ext_id FROM profile WHERE f * x > 1")

MULTI_ID_OBJECTS_SQL = f"""
WITH scope AS ({SCOPE_SQL})
SELECT object_key, count(*) AS n_links FROM scope GROUP BY object_key HAVING count(*) >= 2
"""

SHARED_OBJECT_IDS_SQL = with_profile("SELECT ext_id FROM profile WHERE shared")

DISCREPANCIES_SQL = with_profile(
    """
SELECT 1 AS rule, f.ext_id, 'EntrezGene ID not associated with a marker' AS message
FROM feed f JOIN profile p ON f.ext_id = p.ext_id WHERE p.x = 0
UNION ALL
SELECT 2, ext_id, 'EntrezGene ID associated with multiple markers' FROM profile WHERE f * x > 1
UNION ALL
SELECT 3, ext_id, 'EntrezGene ID associated with a marker that has multiple EG associations'
FROM profile WHERE shared
"""
)

FLAGGED_IDS_SQL = with_profile("SELECT ext_id FROM profile WHERE x = 0 OR f * x > 1 OR shared")

EXCLUDE_FLAGGED_SQL = with_profile(
    "SELECT ext_id, object_key FROM profile WHERE f = 1 AND x = 1 AND NOT shared"
)

DISCREPANCY_COUNTS_SQL = with_profile(
    """
SELECT 1 AS rule, 'EntrezGene ID not associated with a marker' AS message,
       coalesce(sum(CASE WHEN x = 0 THEN f ELSE 0 END), 0) AS n_rows,
       count(CASE WHEN x = 0 THEN 1 END) AS n_ids FROM profile
UNION ALL
SELECT 2, 'EntrezGene ID associated with multiple markers',
       count(CASE WHEN f * x > 1 THEN 1 END), count(CASE WHEN f * x > 1 THEN 1 END) FROM profile
UNION ALL
SELECT 3, 'EntrezGene ID associated with a marker that has multiple EG associations',
       count(CASE WHEN shared THEN 1 END), count(CASE WHEN shared THEN 1 END) FROM profile
"""
)

LOAD_COUNTS_SQL = with_profile(
    """
SELECT coalesce(sum(CASE WHEN x = 0 THEN f ELSE 0 END), 0)
       + count(CASE WHEN f * x > 1 THEN 1 END) + count(CASE WHEN shared THEN 1 END) AS n_discrepancies,
       count(CASE WHEN f = 1 AND x = 1 AND NOT shared THEN 1 END) AS n_associations
FROM profile
"""
)

RULE_OVERLAP_SQL = with_profile(
    """
SELECT rule_set, count(*) AS n_spellings, sum(report_rows) AS n_report_rows FROM (
  SELECT CASE WHEN x = 0 THEN '1'
              WHEN f * x > 1 AND shared THEN '2,3'
              WHEN f * x > 1 THEN '2'
              WHEN shared THEN '3' ELSE 'accepted' END AS rule_set,
         CASE WHEN x = 0 THEN f
              ELSE (CASE WHEN f * x > 1 THEN 1 ELSE 0 END) + (CASE WHEN shared THEN 1 ELSE 0 END)
         END AS report_rows
  FROM profile
) GROUP BY rule_set
"""
)

ID_FANOUT_HISTOGRAM_SQL = with_profile(
    "SELECT x, count(*) AS n_spellings, sum(f) AS n_lines FROM profile GROUP BY x"
)

NEXT_KEY_SQL = "SELECT max(accession_key) + 1 AS next_key FROM accession"

ASSIGN_KEYS_SQL = with_profile(
    """
SELECT (SELECT max(accession_key) FROM accession)
       + row_number() OVER (ORDER BY ext_id) AS accession_key, ext_id, object_key
FROM profile WHERE f = 1 AND x = 1 AND NOT shared
"""
)

# The split of an ID: the trailing ASCII digit run and the text before it.
SPLIT_ACCESSION_SQL = """
SELECT accession_key, acc_id,
       left(acc_id, length(acc_id) - length(regexp_extract(acc_id, '([0-9]+)$', 1))) AS prefix_part,
       TRY_CAST(nullif(regexp_extract(acc_id, '([0-9]+)$', 1), '') AS BIGINT) AS numeric_part
FROM accession
"""

BUILD_ACCESSION_ROWS_SQL = f"""
WITH keyed AS ({ASSIGN_KEYS_SQL})
SELECT accession_key, ext_id AS acc_id,
       left(ext_id, length(ext_id) - length(regexp_extract(ext_id, '([0-9]+)$', 1))) AS prefix_part,
       TRY_CAST(nullif(regexp_extract(ext_id, '([0-9]+)$', 1), '') AS BIGINT) AS numeric_part,
       (SELECT namespace_key FROM logical_db WHERE name = 'GEO') AS namespace_key,
       object_key,
       (SELECT object_type_key FROM object_type WHERE name = 'Marker') AS object_type_key,
       1 AS is_private, 1 AS is_preferred,
       (SELECT user_key FROM load_user WHERE name = 'profile link load') AS created_by_key,
       (SELECT user_key FROM load_user WHERE name = 'profile link load') AS modified_by_key,
       DATE '2026-04-01' AS creation_date, DATE '2026-04-01' AS modification_date
FROM keyed
"""

RESOLVE_KEYS_SQL = """
SELECT 'source namespace' AS role, 'Entrez Gene' AS name,
       (SELECT namespace_key FROM logical_db WHERE name = 'Entrez Gene') AS key
UNION ALL SELECT 'target namespace', 'GEO', (SELECT namespace_key FROM logical_db WHERE name = 'GEO')
UNION ALL SELECT 'object type', 'Marker', (SELECT object_type_key FROM object_type WHERE name = 'Marker')
UNION ALL SELECT 'load user', 'profile link load',
       (SELECT user_key FROM load_user WHERE name = 'profile link load')
"""

LOOKUP_NAME_CONFLICTS_SQL = """
SELECT lookup, name, count(*) AS n_rows, min(key) AS min_key FROM (
  SELECT 'logical_db' AS lookup, name, namespace_key AS key FROM logical_db
  UNION ALL SELECT 'object_type', name, object_type_key FROM object_type
  UNION ALL SELECT 'load_user', name, user_key FROM load_user
) WHERE name IS NOT NULL GROUP BY lookup, name HAVING count(*) >= 2
"""

SCAN_REGISTRY_SQL = "SELECT * FROM accession"

OBJECTS_WITH_TWIN_LINKS_SQL = with_profile(
    """
SELECT object_key, list_sort(list(ext_id)) AS spellings
FROM profile WHERE f = 1 AND x = 1 AND NOT shared
GROUP BY object_key HAVING count(*) >= 2
"""
)

TARGET_REFRESH_DIFF_SQL = f"""
WITH new AS ({BUILD_ACCESSION_ROWS_SQL}),
old_links AS (
  SELECT DISTINCT acc_id, object_key, object_type_key FROM accession
  WHERE namespace_key = (SELECT namespace_key FROM logical_db WHERE name = 'GEO')
),
new_links AS (SELECT DISTINCT acc_id, object_key, object_type_key FROM new)
SELECT coalesce(o.acc_id, n.acc_id) AS acc_id, coalesce(o.object_key, n.object_key) AS object_key,
       coalesce(o.object_type_key, n.object_type_key) AS object_type_key,
       CASE WHEN o.object_key IS NOT NULL AND n.object_key IS NOT NULL THEN 'kept'
            WHEN o.object_key IS NOT NULL THEN 'removed' ELSE 'added' END AS change
FROM old_links o FULL OUTER JOIN new_links n
  ON o.acc_id IS NOT DISTINCT FROM n.acc_id AND o.object_key = n.object_key
 AND o.object_type_key = n.object_type_key
"""

DISCREPANCY_CAUSES_SQL = with_profile("""
SELECT ext_id, count(DISTINCT s.object_key) AS n_objects, any_value(f) > 1 AS repeated_line,
       count(*) > count(DISTINCT s.object_key) AS repeated_link,
       bool_or(EXISTS (SELECT 1 FROM scope o WHERE o.object_key = s.object_key
                       AND lower(o.acc_id) IS DISTINCT FROM lower(p.ext_id))) AS other_ids,
       n_objects = 1 AND NOT other_ids AS duplicates_only
FROM profile p JOIN scope s ON lower(s.acc_id) = lower(p.ext_id)
WHERE outcome = 'flagged' GROUP BY ext_id
""")
