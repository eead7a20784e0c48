"""What past load runs did: counts over time, and the registry keys they used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrefspark.config import DEFAULT_CONFIG, LoadConfig
from xrefspark.functions.ids import is_valid_feed_id
from xrefspark.operators import rules as R
from xrefspark.operators.ranges import latest_before
from xrefspark.plans.context import FEED_SQL, SCOPE_SQL, LoadContext
from xrefspark.sources.tables import Tables


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load run: its lines by kind and the keys of its new registry rows."""
    t = Tables(spark, tables_dir)

    def lines(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    key = F.when(F.col("kind") == "bulk", F.col("accession_key"))
    # Counting the uses of each key first lets every run's keys spread over many tasks.
    per_key = t.run_line.groupBy("run_id", key.alias("key")).agg(
        lines("feed").alias("n_staged"),
        lines("quarantine").alias("n_quarantined"),
        lines("report").alias("n_discrepancies"),
        lines("bulk").alias("n_associations"),
    )
    counts = ["n_staged", "n_quarantined", "n_discrepancies", "n_associations"]
    per_run = per_key.groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        F.count("key").alias("n_keys"),
    )
    return t.load_run.join(per_run, "run_id", "left").select(
        "run_id",
        "started_at",
        "ended_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "first_key",
        "last_key",
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
    )


def key_gap_audit(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unbroken ranges of registry keys that were never used, or used more than once.

    Registry rows and the bulk lines of past runs both use keys; a bulk line counts for
    the target namespace.
    """
    ctx = LoadContext(spark, tables_dir, config)
    target = ctx.keys("target namespace").target_namespace
    bulk = ctx.tables.run_line.where(F.col("kind") == "bulk")
    uses = ctx.registry.select("accession_key", "namespace_key").unionByName(
        bulk.select("accession_key", F.lit(target).alias("namespace_key"))
    )
    keys = (
        uses.where(F.col("accession_key").isNotNull())
        .groupBy(F.col("accession_key").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("namespace_key")).alias("namespaces"))
    )
    unused = latest_before(keys.select("key"), "key", "last").where(F.col("key") > F.col("last") + 1)
    zero = F.lit(0).cast("bigint")
    columns = ["first_key", "last_key", "status", "n_keys", "n_uses", "n_namespaces"]
    unused = unused.select(F.col("last") + 1, F.col("key") - 1, F.lit("unused"), F.col("key") - F.col("last") - 1, zero, zero)

    reused = latest_before(keys.where(F.col("n") > 1), "key", "last")
    reused = reused.withColumn("start", F.when(F.col("last").isNull() | (F.col("key") > F.col("last") + 1), F.col("key")))
    reused = (
        latest_before(reused, "start", "started")
        .groupBy(F.coalesce("start", "started").alias("first_key"))
        .agg(
            F.max("key").alias("last_key"),
            F.lit("reused").alias("status"),
            F.count(F.lit(1)).alias("n_keys"),
            F.sum("n").alias("n_uses"),
            F.size(F.array_distinct(F.flatten(F.collect_set("namespaces")))).cast("bigint").alias("n_namespaces"),
        )
    )
    return unused.toDF(*columns).unionByName(reused)


def discrepancy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported ID and rule over all runs that had a feed: since when it is open, or how it ended.

    The runs are a short list (one a week, say), so they travel as one value, and each
    pair carries the list of the runs that reported it.
    """
    lines = Tables(spark, tables_dir).run_line
    feed = lines.where(F.col("kind") == "feed")
    runs = feed.agg(F.array_sort(F.collect_set("run_id")).alias("runs")).scalar()
    latest = feed.agg(F.max("run_id")).scalar()
    pairs = (
        lines.where((F.col("kind") == "report") & F.col("rule").isNotNull() & F.array_contains(runs, F.col("run_id")))
        .groupBy("ext_id", "rule")
        .agg(F.array_sort(F.collect_set("run_id")).alias("reported"))
        .withColumn("last_without", F.array_max(F.array_except(runs, "reported")))
    )
    since = F.array_min(
        F.filter("reported", lambda run: F.col("last_without").isNull() | (run > F.col("last_without")))
    )
    fed = feed.where(F.col("run_id") == latest).select("ext_id", F.lit(True).alias("fed")).distinct()
    return pairs.join(fed, "ext_id", "left").select(
        "ext_id",
        "rule",
        F.size("reported").cast("bigint").alias("n_runs"),
        F.array_min("reported").alias("first_run"),
        F.array_max("reported").alias("last_run"),
        F.when(since.isNotNull(), "open").when(F.col("fed").isNull(), "gone").otherwise("resolved").alias("status"),
        since.alias("open_since"),
    )


def rejudge_past_runs(spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG) -> DataFrame:
    """IDs of past feeds whose outcome or object would differ by the registry as it is now.

    The lines of a run are summed up per ID, so feed, report and bulk lines need no join,
    and all runs are matched with the registry at once.
    """
    ctx = LoadContext(spark, tables_dir, config)

    def any_line(condition: Column) -> Column:
        return F.coalesce(F.bool_or(condition), F.lit(False))

    report, bulk = F.col("kind") == "report", F.col("kind") == "bulk"
    then = (
        ctx.tables.run_line.where(is_valid_feed_id("ext_id"))
        .groupBy("run_id", "ext_id")
        .agg(
            F.count_if(F.col("kind") == "feed").alias("f"),
            F.when(any_line(report & (F.col("rule") == 1)), "unmatched")
            .when(any_line(report & F.col("rule").isin(2, 3)), "flagged")
            .when(any_line(bulk), "accepted")
            .otherwise("unknown")
            .alias("outcome_then"),
            F.min(F.when(bulk, F.col("object_key"))).alias("loaded"),
        )
        .where(F.col("f") > 0)
    )
    judged = R.profile_from_counts(then, ctx.scope).select(
        "run_id",
        "ext_id",
        "outcome_then",
        F.when(F.col("outcome_then") == "accepted", F.col("loaded")).alias("object_then"),
        F.col("outcome").alias("outcome_now"),
        F.when(F.col("outcome") == "accepted", F.col("object_key")).alias("object_now"),
    )
    return judged.where(
        (F.col("outcome_then") != F.col("outcome_now")) | ~F.col("object_then").eqNullSafe(F.col("object_now"))
    )


# Reference SQL for the tests.

LOAD_RUN_SUMMARY_SQL = """
SELECT r.run_id, r.started_at, r.ended_at, count(*) FILTER (WHERE kind = 'feed') AS n_staged,
       count(*) FILTER (WHERE kind = 'quarantine') AS n_quarantined, count(*) FILTER (WHERE kind = 'report') AS n_discrepancies,
       count(*) FILTER (WHERE kind = 'bulk') AS n_associations,
       min(accession_key) FILTER (WHERE kind = 'bulk') AS first_key,
       max(accession_key) FILTER (WHERE kind = 'bulk') AS last_key,
       count(DISTINCT accession_key) FILTER (WHERE kind = 'bulk') AS n_keys
FROM load_run r LEFT JOIN run_line l ON l.run_id = r.run_id
GROUP BY r.run_id, r.started_at, r.ended_at
"""

KEY_GAP_AUDIT_SQL = """
WITH uses AS (
  SELECT accession_key AS k, namespace_key AS ns FROM accession WHERE accession_key IS NOT NULL
  UNION ALL
  SELECT accession_key, (SELECT namespace_key FROM logical_db WHERE name = 'GEO')
  FROM run_line WHERE kind = 'bulk' AND accession_key IS NOT NULL),
per_key AS (SELECT k, count(*) AS n FROM uses GROUP BY k),
gaps AS (SELECT lag(k) OVER (ORDER BY k) + 1 AS a, k - 1 AS b FROM per_key),
reused AS (SELECT k, k - row_number() OVER (ORDER BY k) AS island FROM per_key WHERE n > 1)
SELECT a AS first_key, b AS last_key, 'unused' AS status, b - a + 1 AS n_keys, 0 AS n_uses, 0 AS n_namespaces
FROM gaps WHERE a <= b
UNION ALL
SELECT min(k), max(k), 'reused', count(DISTINCT k), count(*), count(DISTINCT ns)
FROM reused JOIN uses USING (k) GROUP BY island
"""

DISCREPANCY_HISTORY_SQL = """
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS n FROM run_line WHERE kind = 'feed' GROUP BY run_id),
latest AS (SELECT max(run_id) AS run_id, max(n) AS n FROM runs),
reported AS (SELECT DISTINCT ext_id, rule, run_id, n FROM run_line JOIN runs USING (run_id)
             WHERE kind = 'report' AND rule IS NOT NULL),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY ext_id, rule ORDER BY n) AS island FROM reported),
unbroken AS (SELECT ext_id, rule, min(run_id) AS since FROM islands GROUP BY ext_id, rule, island
             HAVING max(n) = (SELECT n FROM latest)),
fed AS (SELECT DISTINCT ext_id FROM run_line WHERE kind = 'feed' AND run_id = (SELECT run_id FROM latest))
SELECT ext_id, rule, count(*) AS n_runs, min(run_id) AS first_run, max(run_id) AS last_run,
       CASE WHEN any_value(since) IS NOT NULL THEN 'open'
            WHEN ext_id NOT IN (SELECT ext_id FROM fed) THEN 'gone' ELSE 'resolved' END AS status,
       any_value(since) AS open_since
FROM reported LEFT JOIN unbroken USING (ext_id, rule) GROUP BY ext_id, rule
"""

REJUDGE_PAST_RUNS_SQL = f"""
WITH scope AS ({SCOPE_SQL}),
links AS (SELECT object_key, count(*) AS n_links FROM scope GROUP BY object_key),
per_id AS (SELECT lower(acc_id) AS folded, count(*) AS x, max(n_links) AS most, min(object_key) AS object_key
           FROM scope JOIN links USING (object_key) WHERE acc_id IS NOT NULL GROUP BY lower(acc_id)),
fed AS (SELECT run_id, ext_id, count(*) AS f
        FROM ({FEED_SQL.replace("line_no", "run_id").replace("id_feed", "(SELECT * FROM run_line WHERE kind = 'feed')")})
        GROUP BY run_id, ext_id),
reports AS (SELECT run_id, ext_id, min(rule) AS rule FROM run_line WHERE kind = 'report' GROUP BY run_id, ext_id),
bulk AS (SELECT run_id, ext_id, min(object_key) AS object_key FROM run_line WHERE kind = 'bulk' GROUP BY run_id, ext_id),
outcomes AS (
  SELECT fed.run_id, fed.ext_id,
         CASE WHEN rule = 1 THEN 'unmatched' WHEN rule IN (2, 3) THEN 'flagged'
              WHEN bulk.run_id IS NOT NULL THEN 'accepted' ELSE 'unknown' END AS outcome_then,
         bulk.object_key AS loaded,
         CASE WHEN x IS NULL THEN 'unmatched' WHEN f = 1 AND x = 1 AND most = 1 THEN 'accepted' ELSE 'flagged' END AS outcome_now,
         per_id.object_key AS matched
  FROM fed LEFT JOIN reports ON reports.run_id = fed.run_id AND reports.ext_id = fed.ext_id
  LEFT JOIN bulk ON bulk.run_id = fed.run_id AND bulk.ext_id = fed.ext_id
  LEFT JOIN per_id ON folded = lower(fed.ext_id)),
judged AS (SELECT run_id, ext_id, outcome_then, CASE WHEN outcome_then = 'accepted' THEN loaded END AS object_then,
                  outcome_now, CASE WHEN outcome_now = 'accepted' THEN matched END AS object_now FROM outcomes)
SELECT * FROM judged WHERE outcome_then <> outcome_now OR object_then IS DISTINCT FROM object_now
"""
