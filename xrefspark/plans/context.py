"""Shared inputs of the jobs: tables, resolved keys, scope, feed and profile."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from xrefspark.config import DEFAULT_CONFIG, LoadConfig
from xrefspark.operators import rules as R
from xrefspark.operators.lookups import ResolvedKeys, resolve_config
from xrefspark.session import checkpoint_root
from xrefspark.sources.tables import Tables


class LoadContext:
    """Lazy views of one input folder under one configuration.

    Keys are resolved once per context (a tiny job over the lookup tables) and
    then used as literals, so the scope filter reaches the registry scan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, config: LoadConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.tables_dir = tables_dir
        self.config = config
        self.tables = Tables(spark, tables_dir)
        self._keys: dict[tuple[str, ...], ResolvedKeys] = {}

    @property
    def lookups(self) -> dict[str, DataFrame]:
        t = self.tables
        return {"logical_db": t.logical_db, "object_type": t.object_type, "load_user": t.load_user}

    def keys(self, *roles: str) -> ResolvedKeys:
        roles = roles or ("source namespace", "target namespace", "object type", "load user")
        if roles not in self._keys:
            self._keys[roles] = resolve_config(self.spark, self.lookups, self.config, list(roles))
        return self._keys[roles]

    @property
    def registry(self) -> DataFrame:
        return self.tables.registry

    @property
    def feed(self) -> DataFrame:
        return self.tables.feed

    def scope_of(self, registry: DataFrame) -> DataFrame:
        k = self.keys("source namespace", "object type")
        return R.scope_xref(registry, k.source_namespace, k.object_type)

    @cached_property
    def scope(self) -> DataFrame:
        return self.scope_of(self.registry)

    @cached_property
    def profile(self) -> DataFrame:
        """The per-spelling profile, for jobs that read it once."""
        return R.profile_ids(self.feed, self.scope)

    @cached_property
    def stored_profile(self) -> DataFrame:
        """The same, stored once however many rules read it."""
        checkpoint_root(self.spark)
        return self.profile.checkpoint()


# Reference SQL (DuckDB or Spark SQL over the input tables registered as views
# under their own names) that states what the jobs return; the tests compare
# each job with its statement. These are the shared building blocks.

# The staged feed: lines that are not empty and hold no tab or line break.
FEED_SQL = """
SELECT line_no, ext_id FROM id_feed
WHERE ext_id <> '' AND strpos(ext_id, chr(9)) = 0
  AND strpos(ext_id, chr(10)) = 0 AND strpos(ext_id, chr(13)) = 0
"""

# The scope: source-namespace links of the configured object type.
SCOPE_SQL = """
SELECT accession_key, acc_id, object_key FROM accession
WHERE namespace_key = (SELECT namespace_key FROM logical_db WHERE name = 'Entrez Gene')
  AND object_type_key = (SELECT object_type_key FROM object_type WHERE name = 'Marker')
"""

# Per exact feed spelling: f, x, shared, smallest matched object, outcome.
PROFILE_SQL = f"""
WITH feed AS ({FEED_SQL}), scope AS ({SCOPE_SQL}),
links AS (SELECT object_key, count(*) AS n_links FROM scope GROUP BY object_key),
per_id AS (
  SELECT lower(s.acc_id) AS folded, count(*) AS x, max(l.n_links) AS max_links,
         min(s.object_key) AS object_key
  FROM scope s JOIN links l ON s.object_key = l.object_key
  WHERE s.acc_id IS NOT NULL GROUP BY lower(s.acc_id)
),
spelled AS (SELECT ext_id, count(*) AS f FROM feed GROUP BY ext_id)
SELECT ext_id, f, coalesce(x, 0) AS x, coalesce(max_links > 1, false) AS shared, object_key,
       CASE WHEN coalesce(x, 0) = 0 THEN 'unmatched'
            WHEN f = 1 AND x = 1 AND NOT coalesce(max_links > 1, false) THEN 'accepted'
            ELSE 'flagged' END AS outcome
FROM spelled LEFT JOIN per_id ON lower(ext_id) = folded
"""


def with_profile(body: str) -> str:
    """A statement over the views feed, scope and profile."""
    return f"WITH feed AS ({FEED_SQL}), scope AS ({SCOPE_SQL}), profile AS ({PROFILE_SQL})\n{body}"
